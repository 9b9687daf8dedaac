"""Near-duplicate texts by the Jaccard similarity of their word shingles.

A text's set is its distinct shingles.  Each shingle falls into one of 64
groups by its hash, and the counts per group are a point.  Two sets share at
most the sum of the smaller counts of each group, so points whose sum is too
small need no comparison.  Points lie in the leaves of a tree: a leaf holds
neighbouring sets and the box around them, and two leaves are only brought
together when the same bound, taken on their boxes, allows a link.

For long texts of unrelated content the points are all about equally far
apart, so one tree over a corpus would compare nearly every leaf with every
other.  Trees are therefore built per key: sets get 48 keys, each from the
minima of four hash functions over the shingles, and two sets at the lowest
similarity share one except once in 80 million times.  Every pair found is
verified on 32-bit hashes of the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import components
from crashlens.llm.staging import staged, with_results
from crashlens.llm.texts import mix, shingle_hashes, slices, word_hashes

GROUPS = 64
KEYS, MINIMA = 48, 4
LEAF_ROWS, LEAF_BYTES = 256, 4 << 20
SIMILAR = (3, 4)  # least intersection over union, as a fraction
_FACTORS = mix(np.arange(1, KEYS * MINIMA + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def _keys(shingles: np.ndarray) -> np.ndarray:
    low = np.full(KEYS * MINIMA, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(13)).astype(np.uint32)
    for start in range(0, len(values), 2048):
        part = _FACTORS[:, None] * values[None, start:start + 2048]
        low = np.minimum(low, (part ^ (part >> np.uint32(15))).min(axis=1))
    rows = low.reshape(KEYS, MINIMA).astype(np.uint64)
    key = np.arange(1, KEYS + 1, dtype=np.uint64)
    for k in range(MINIMA):
        key = mix(key ^ rows[:, k])
    return key.view(np.int64)


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    shingles, bounds = shingle_hashes(*word_hashes(texts), width)
    return [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _set_id(shingles: np.ndarray) -> int:
    """One number for a set; 0 only for the empty one."""
    if not len(shingles):
        return 0
    mixed = mix(shingles)
    both = mix(np.array([mixed.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed) ^ np.uint64(len(mixed))]))
    return int(mix(both[:1] + both[1:] * np.uint64(3)).view(np.int64)[0]) or 1


def _short(shingles: np.ndarray) -> np.ndarray:
    """The upper halves of sorted hashes: half the size to send, still sorted."""
    return (shingles >> np.uint64(32)).astype(np.uint32)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of hashes, sorted, reach the similarity."""
    small, large = sorted((a, b), key=len)
    if len(small) * SIMILAR[1] < len(large) * SIMILAR[0]:
        return False
    place = np.minimum(np.searchsorted(large, small), len(large) - 1)
    both = int((large[place] == small).sum())
    return both * SIMILAR[1] >= (len(a) + len(b) - both) * SIMILAR[0]


def link_texts(docs: DataFrame, width: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``n_shingles``, ``set_id``, ``class_id`` and ``component_id``.

    Linked texts have one ``class_id``; ``component_id`` is the smallest
    document id among them.  Texts
    with equal sets are linked; null texts and texts without words have an
    empty set and link with nothing.  Rows with equal ids are told apart by
    their texts.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = _shingle_sets(part.column("text"), width)
                keys = np.concatenate([_keys(s) for s in sets if len(s)] or [np.zeros(0, np.int64)])
                ends = np.cumsum([0, *(KEYS * (len(s) > 0) for s in sets)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("record"), pa.array([_set_id(s) for s in sets], pa.int64()),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys))],
                    ["record", "set", "n", "keys"])

    kept = docs.select(F.struct(*(c for c in docs.columns if c != text)).alias("record"), docs[text].alias("text"))
    record = kept.schema["record"].dataType.simpleString()
    signed = staged(kept.mapInArrow(sign, f"record {record}, set long, n long, keys array<long>"), "signatures")
    sets = staged(signed.where("set <> 0").groupBy("set").agg(F.first("keys").alias("keys"),
                                                             F.min(f"record.{doc_id}").alias("doc")), "sets")
    keys = sets.select("set", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set").alias("lead"), F.max("set").alias("last")).where("lead < last")
    members = staged(keys.join(shared.select("key", "lead"), "key"), "members")

    # The sets that share a key with another, each from one of its documents.
    # Their number grows with the corpus, so this join is always a merge join.
    wanted = staged(members.select("set").distinct().join(sets.select("set", "doc"), "set"), "candidates")
    chosen = (docs.select(docs[doc_id].alias("id"), docs[text].alias("text"))
              .join(wanted.hint("merge"), F.col("id").eqNullSafe(F.col("doc"))).select("set", "text"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [(i, s) for i, s in zip(part.column("set").to_pylist(), _shingle_sets(part.column("text"), width))
                         if _set_id(s) == i]
                yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int64()),
                                                  pa.array([_short(s).tobytes() for _, s in found], pa.binary())], ["set", "shingles"])

    shingles = staged(chosen.mapInArrow(collect, "set long, shingles binary").dropDuplicates(["set"]), "shingles")

    leads = staged(members.where("set <> lead").groupBy("set", "lead").count().groupBy("set")
                   .agg(F.max_by("lead", F.struct("count", "lead")).alias("tested")), "leads")
    links = staged(_lead_links(leads, shingles), "text-links")
    classes = components(links)
    # The classes found so far are stars, which settle in fewer rounds than their links would.
    classes = components(_leaf_links(members, leads, shingles, classes).union(classes))
    grouped = signed.select("record", "set", "n").join(classes, F.col("set") == F.col("node"), "left").select(
        "record", "set", "n", F.coalesce("component", "set").alias("class"))
    smallest = (grouped.where("class <> 0").groupBy("class").agg(F.min(f"record.{doc_id}").alias("smallest"))
                .withColumnRenamed("class", "of"))
    joined = grouped.join(smallest, F.col("class") == F.col("of"), "left")
    return with_results(joined, "record", n_shingles=F.col("n"), set_id=F.col("set"), class_id=F.col("class"),
                        component_id=F.coalesce("smallest", f"record.{doc_id}"))


def _lead_links(leads: DataFrame, shingles: DataFrame) -> DataFrame:
    """Links of each set with the first set of the keys it shares most often:
    a large group of near copies becomes a few stars, in time linear in its size."""
    pairs = (leads.withColumnRenamed("tested", "lead").join(shingles, "set").withColumnRenamed("shingles", "mine")
             .join(shingles.withColumnsRenamed({"set": "lead", "shingles": "theirs"}), "lead"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [similar(np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32))
                    for a, b in zip(batch.column("mine"), batch.column("theirs"))]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return pairs.select(F.col("set").alias("a"), F.col("lead").alias("b"), "mine", "theirs").mapInArrow(verify, "a long, b long")


def _leaf_links(members: DataFrame, leads: DataFrame, shingles: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between sets that share a key but are not yet in one class.  Two
    sets alone on their key have been compared already."""
    placed = (members.join(classes, F.col("set") == F.col("node"), "left").join(leads, "set", "left")
              .select("key", "set", F.coalesce("component", "set").alias("class"),
                      ((F.col("set") != F.col("lead")) & ~F.col("lead").eqNullSafe(F.col("tested"))).alias("open")))
    # Keys with the same members ask the same question: one of them is enough.
    mixed = (placed.groupBy("key").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"),
                                       F.sum(F.xxhash64("set") % F.lit(1 << 40)).alias("sum"),
                                       F.bool_or("open").alias("untested"))
             .where("low < high and (n > 2 or untested)").groupBy("n", "low", "high", "sum").agg(F.min("key").alias("key")).select("key"))
    rows = placed.join(mixed, "key").join(shingles, "set")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sets, group = (batch.column(c).to_numpy() for c in ("key", "set", "class"))
            data = batch.column("shingles").to_pylist()
            start = 0
            while start < len(keys):
                stop, size = start, 0
                while stop < len(keys) and keys[stop] == keys[start] and stop - start < LEAF_ROWS and size < LEAF_BYTES:
                    size += len(data[stop])
                    stop += 1
                values = [np.frombuffer(d, np.uint32) for d in data[start:stop]]
                box = np.max([np.bincount(v >> np.uint32(26), minlength=GROUPS) for v in values], axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[start:start + 1]), pa.array(sets[start:start + 1]), pa.array([min(map(len, values))]),
                     pa.array([box.tolist()]), pa.array([sets[start:stop].tobytes()]), pa.array([group[start:stop].tobytes()]),
                     pa.array([data[start:stop]], pa.list_(pa.binary()))],
                    ["key", "leaf", "least", "box", "sets", "classes", "shingles"])
                start = stop

    leaves = staged(rows.select("key", F.length("shingles").alias("size"), "set", "class", "shingles")
                    .repartitionByRange("key", "size", "set").sortWithinPartitions("key", "size", "set")
                    .mapInArrow(pack, "key long, leaf long, least long, box array<long>, sets binary, classes binary, "
                                      "shingles array<binary>"), "leaves")
    a, b = (leaves.select("key", *(F.col(c).alias(f"{c}_{s}") for c in ("leaf", "least", "box"))) for s in "ab")
    most = F.aggregate(F.zip_with("box_a", "box_b", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda s, x: s + x)
    pairs = (a.join(b, "key").where("leaf_a < leaf_b")
             .where(most * sum(SIMILAR) >= (F.col("least_a") + F.col("least_b")) * SIMILAR[0]).select("key", "leaf_a", "leaf_b"))
    content = ("sets", "classes", "shingles")
    for s in "ab":
        pairs = pairs.join(leaves.select("key", *(F.col(c).alias(f"{c}_{s}") for c in ("leaf", *content))), ["key", f"leaf_{s}"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [s for s in ("", "_a", "_b") if f"sets{s}" in batch.schema.names]
            for i in range(batch.num_rows):
                sets, classes, values = ([batch.column(f"{c}{s}")[i].as_py() for s in sides] for c in content)
                links = _compare(np.frombuffer(b"".join(sets), np.int64), np.frombuffer(b"".join(classes), np.int64),
                                 [np.frombuffer(v, np.uint32) for side in values for v in side], len(values[0]))
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])

    return (leaves.select(*content).mapInArrow(compare, "a long, b long")
            .union(pairs.mapInArrow(compare, "a long, b long")))


def _compare(sets: np.ndarray, classes: np.ndarray, values: list[np.ndarray], first: int) -> list[tuple[int, int]]:
    """Links that join the classes of the sets: each of the ``first`` sets is
    compared with all those that the sums of smaller counts leave possible."""
    points = np.array([np.bincount(v >> np.uint32(26), minlength=GROUPS) for v in values], np.int32)
    sizes, classes, links = points.sum(axis=1), classes.copy(), []
    for i in range(first):
        most = np.minimum(points[i], points).sum(axis=1)
        for j in np.flatnonzero((most * sum(SIMILAR) >= (sizes + sizes[i]) * SIMILAR[0]) & (classes != classes[i])):
            if classes[i] != classes[j] and similar(values[i], values[j]):
                links.append((int(sets[i]), int(sets[j])))
                classes[classes == classes[j]] = classes[i]
    return links
