"""Finding benchmark passages in a corpus, with some words substituted.

Fixed masks over a few consecutive words select the positions that are hashed
and skip the others, so a substituted word at a skipped position does not
change the hash.  The masks are chosen so that, wherever the allowed substitutions
fall, one of them meets only equal words somewhere.  A compact filter of the benchmark's hashes
picks the few positions of the corpus that may match; these are joined with the
benchmark, and each hit is compared word by word with the item it points to.

All of it is DataFrame functions, so texts never leave the JVM.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.staging import let, staged

# 1: the word counts, 0: any word.  Together they find 3 substitutions in 16 words.
MASKS = ("11111", "111011")
MASK_WORDS = 16  # a longer passage has a stretch of this length with the same share of equal words
SPACES = r"[\x20\x09-\x0D]+"
FILTER_WORDS = 1 << 17  # of 64 bits each: one megabyte


def words_of(text: Column) -> Column:
    """The words of a text in lower case; null has none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACES), lambda w: w != "")


@lru_cache
def covering_masks(size: int, similarity: float) -> tuple[str, ...]:
    """Masks of which at least one meets only equal words in any passage of
    ``size`` words that has the wanted share of them equal."""
    size = min(size, MASK_WORDS)
    equal = min(size, max(1, ceil(size * similarity - 1e-9)))
    changed = [sum(1 << i for i in places) for places in combinations(range(size), size - equal)]

    def found(mask: str, words: int) -> bool:
        bits = int(mask[::-1], 2)
        return any(not bits << i & words for i in range(size - len(mask) + 1))

    if all(any(found(m, c) for m in MASKS) for c in changed):
        return MASKS
    for weight in range(min(5, equal), 0, -1):
        masks = ["".join("01"[j in inner or j in (0, span - 1)] for j in range(span)) for span in range(weight, size + 1)
                 for inner in combinations(range(1, span - 1), max(0, weight - 2)) if weight > 1 or span == 1]
        chosen, left = [], changed
        while left and masks:
            best = max(masks, key=lambda m: sum(found(m, c) for c in left))
            rest = [c for c in left if not found(best, c)]
            if len(rest) == len(left):
                break
            chosen.append(best)
            left = rest
        if not left:
            return tuple(chosen)
    raise ValueError(f"no masks find {size - equal} changed words among {size}")


def _placed(rows: DataFrame, keys: list[str], position: str, masks: tuple[str, ...]) -> DataFrame:
    """One row per mask and place: the hash ``seed`` and the word at which it starts."""
    def of_mask(mask: str, hashes: Column) -> Column:
        starts = F.when(F.size(hashes) >= len(mask), F.sequence(F.lit(0), F.size(hashes) - len(mask)))
        chosen = [j for j, c in enumerate(mask) if c == "1"]
        return F.coalesce(F.transform(starts, lambda i: F.xxhash64(F.lit(int("1" + mask, 2)), *(hashes[i + j] for j in chosen))),
                          F.array().cast("array<bigint>"))

    hashes = F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w))
    seeds = let(hashes, lambda h: F.array(*(of_mask(m, h) for m in masks)))
    return (rows.select(*keys, F.explode(seeds).alias("seeds")).select(*keys, F.posexplode("seeds").alias(position, "seed")))


def _maybe_among(name: str, known: DataFrame) -> Column:
    """Whether the hash in column ``name`` may be one of those in ``known``: false only if it
    isn't.  The filter has a fixed size; the more hashes there are, the more others pass."""
    word = F.shiftright(name, 6).bitwiseAND(F.lit(FILTER_WORDS - 1))
    bit = F.col(name).bitwiseAND(F.lit(63)).cast("int")
    rows = (known.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("bits"))
            .groupBy("word").agg(F.bit_or("bits").alias("bits")).collect())
    words = [0] * FILTER_WORDS
    for row in rows:
        words[row["word"]] = row["bits"]
    marks = known.sparkSession.createDataFrame([(words,)], "words array<bigint>").scalar()
    return F.call_function("shiftright", F.get(marks, word), bit).bitwiseAND(F.lit(1)) == 1


def find_passages(docs: DataFrame, benchmark: DataFrame, least_words: int = 16, similarity: float = 0.8,
                  doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """Benchmark passages in documents: ``doc_id, version, item_id, n_equal, start``.

    A document holds a passage of an item when ``least_words`` words in a row
    (or all words of a shorter item) stand in both with at least
    ``similarity`` of them equal, place by place.  An item of one or two common words is
    therefore found in very many documents.  ``n_equal`` counts the equal
    words of the whole alignment, which begins at word ``start``; ``version``
    is the hash of id and text that tells apart documents with one id.  Null texts hold
    nothing; repeated rows are reported once.
    """
    items = benchmark.select(benchmark[item_id].alias("item_id"), words_of(benchmark[item_text]).alias("item"),
                             benchmark[item_text].alias("text")).distinct()
    rows = docs.select(docs[doc_id].alias("doc_id"), F.xxhash64(docs[doc_id], docs[text]).alias("version"),
                       docs[text].alias("text"))
    size = F.least(F.size("item"), F.lit(min(least_words, MASK_WORDS)))
    sizes = [r["n"] for r in items.select(size.alias("n")).where("n > 0").distinct().collect()]
    by_masks: dict[tuple[str, ...], list[int]] = {}
    for n in sorted(sizes):
        by_masks.setdefault(covering_masks(n, similarity), []).append(n)
    masks = tuple(sorted({m for chosen in by_masks for m in chosen})) or MASKS
    item_seeds = _placed(items.where(F.lit(False)), ["item_id", "item"], "item_at", MASKS)
    for chosen, of_size in by_masks.items():
        item_seeds = item_seeds.union(_placed(items.where(size.isin(of_size)), ["item_id", "item"], "item_at", chosen))
    item_seeds = staged(item_seeds.withColumn("n_words", F.size("item")).drop("item"), "seeds")
    hits = (_placed(rows, ["doc_id", "version"], "doc_at", masks).where(_maybe_among("seed", item_seeds)).join(item_seeds, "seed")
            .select("doc_id", "version", "item_id", "n_words", (F.col("doc_at") - F.col("item_at")).alias("start")).distinct())
    hits = staged(hits, "hits")

    # Few documents have hits: the others' texts aren't shuffled.  Each is split into words
    # once, and only the words beside its hits go on.
    places = hits.groupBy("version").agg(F.collect_list(F.struct("item_id", "n_words", "start")).alias("hits")).withColumnRenamed("version", "hit")
    aligned = (rows.where(_maybe_among("version", hits)).join(places, F.col("version") == F.col("hit"))
               .select("doc_id", "version", F.explode(let(words_of(F.col("text")), lambda w: F.transform("hits", lambda h: F.struct(
                   h["item_id"].alias("item_id"), h["start"].alias("start"),
                   F.slice(w, F.greatest(h["start"], F.lit(0)) + 1, h["n_words"]).alias("words"))))).alias("hit"))
               .select("doc_id", "version", "hit.*")
               .join(items.select(F.col("item_id").alias("of"), "item"), F.col("item_id").eqNullSafe(F.col("of"))))
    skipped = F.greatest(-F.col("start"), F.lit(0))
    common = F.greatest(F.least(F.size("words"), F.size("item") - skipped), F.lit(0))
    equal = F.zip_with(F.slice("words", F.lit(1), common), F.slice("item", skipped + 1, common), lambda a, b: (a == b).cast("int"))
    window = F.least(F.lit(least_words), F.size("item"))

    def total(flags: Column) -> Column:
        return F.aggregate(flags, F.lit(0), lambda s, x: s + x)

    dense = F.exists(F.sequence(F.lit(1), F.size("equal") - F.col("window") + 1),
                     lambda i: total(F.slice("equal", i, F.col("window"))) >= F.col("window") * similarity)
    return (aligned.select("doc_id", "version", "item_id", "start", equal.alias("equal"), window.alias("window"))
            .where(F.size("equal") >= F.col("window")).where(dense)
            .groupBy("doc_id", "version", "item_id")
            .agg(F.max(F.struct(total(F.col("equal")).cast("long").alias("n_equal"), "start")).alias("best"))
            .select("doc_id", "version", "item_id", "best.n_equal", "best.start"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      **options) -> DataFrame:
    """The documents that hold no passage of the benchmark, unchanged."""
    found = staged(find_passages(docs, benchmark, doc_id=doc_id, text=text, **options).select("version").distinct(),
                   "contaminated").withColumnRenamed("version", "hit")
    return docs.join(found, F.xxhash64(docs[doc_id], docs[text]) == found["hit"], "left_anti")
