"""Drawing the documents of a corpus that resemble a target text collection.

The features of a text are its runs of one or more consecutive words, counted in
buckets of their hashes.  A bucket gains weight as its share in the target
exceeds that in the corpus; a document's weight is the mean gain of its
features.  Documents are drawn without replacement by adding hashed Gumbel noise
to the weights and taking the highest sums, so every task can decide alone how
its documents score, and reruns agree.

Texts are split and their words numbered by Arrow; runs of words are pairs of
such numbers, and only different ones are hashed.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crashlens.llm.staging import staged, with_results
from crashlens.llm.texts import slices, text_bytes

BUCKETS = 10_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # applied in lower case: all ASCII but letters and digits
SLICE_BYTES = 8 << 20


def word_runs(texts: pa.Array, longest: int = 2, buckets: int = BUCKETS) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The number of words of each text, and ``(text, bucket)`` of all runs of 1, 2, ... ``longest`` words.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo ``buckets``.
    """
    data, offsets = text_bytes(texts)
    texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))  # ascii_lower needs an array of its own
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    flat, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.not_equal(flat, "")
    words, owner = flat.filter(filled).dictionary_encode(), owner.filter(filled).to_numpy()
    number = words.indices.to_numpy().astype(np.int64)
    spelled = [b" " + w.encode() for w in words.dictionary.to_pylist()]
    hashes = [zlib.crc32(w[1:]) for w in spelled]
    run, text, found = number, owner, []
    for size in range(1, longest + 1):
        if size > 1:
            inside = text[:-1] == owner[size - 1:]
            pairs = pa.array((run[:-1] * len(spelled) + number[size - 1:])[inside]).dictionary_encode()
            before, last = np.divmod(pairs.dictionary.to_numpy(), max(1, len(spelled)))
            hashes = [zlib.crc32(spelled[w], hashes[r]) for r, w in zip(before.tolist(), last.tolist())]
            # Runs that would cross into another text end here; the next size must not go on from them.
            run = np.full(len(inside), -1)
            run[inside] = pairs.indices.to_numpy()
            text = np.where(inside, text[:-1], -1)
        bucket = np.array(hashes, np.int64) % buckets
        found.append((text[text >= 0], bucket[run[text >= 0]]))
    return np.bincount(owner, minlength=len(texts)), found


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 2, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; each task sends one number per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                for _, bucket in word_runs(part.column("text"), longest, buckets)[1]:
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in (texts.select(texts[text].alias("text")).mapInArrow(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the smoothed shares in target and corpus, rounded down."""
    n, everything, wanted = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (everything + n) / ((s + 1) * (wanted + n))))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def noise(doc_id, seed: int) -> int:
    """Thousandths of a Gumbel variable drawn from the hash of an id, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = 2, seed: int = 7, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``n_words, n_features, weight, score``."""
    names = ("n_words", "n_features", "weight", "score")
    record = docs.select(F.struct(*(c for c in docs.columns if c != text)).alias("record"),
                         docs[doc_id].alias("id"), docs[text].alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                n_words, runs = word_runs(part.column("text"), longest, len(shared.value))
                count, total = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
                for owner, bucket in runs:
                    # Features come text by text: each text's gains are one segment.
                    filled, start = np.unique(owner, return_index=True)
                    if len(owner):
                        count += np.bincount(owner, minlength=part.num_rows)
                        total[filled] += np.add.reduceat(shared.value.take(bucket), start)
                weight = total // np.maximum(count, 1)
                drawn = weight + np.array([noise(i, seed) for i in part.column("id").to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays([part.column("record"), *map(pa.array, (n_words, count, weight, drawn))],
                                                 ["record", *names])

    scored = record.mapInArrow(score, StructType([record.schema["record"], *(StructField(n, LongType()) for n in names)]))
    return with_results(scored, "record", **{n: F.col(n) for n in names})


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2,
                     buckets: int = BUCKETS, seed: int = 7, doc_id: str = "doc_id", text: str = "text",
                     target_text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``n_words, n_features, weight, score, rank``.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn: those with the highest ``score``, ties to the smaller id
    (null first), ranked from 1; the others' ``rank`` is null.  A text without words has weight 0.
    Rows with equal ids share their noise.  Without a target the
    weights only tell common features from rare ones.  Columns of these names are replaced.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))
    scored = staged(score_documents(docs.drop("rank"), gains, longest, seed, doc_id, text), "scores")
    open_to_draw = scored.where(F.col("n_words") >= least_words)
    # Scores are whole numbers in a narrow range: counting them orders all documents without a global sort.
    counts = sorted(((r["score"], r["count"]) for r in open_to_draw.groupBy("score").count().collect()), reverse=True)
    wanted = percent * sum(n for _, n in counts) // 100
    before, ahead = [], 0
    for value, n in counts:
        if ahead >= wanted:
            break
        before.append((value, ahead))
        ahead += n
    places = scored.sparkSession.createDataFrame(before, "reached long, ahead long")
    rank = F.col("ahead") + F.row_number().over(Window.partitionBy("score").orderBy(F.col(doc_id).asc_nulls_first()))
    eligible = F.col("n_words") >= least_words
    drawn = (scored.where(eligible).join(F.broadcast(places), F.col("score") == F.col("reached"))
             .withColumn("rank", rank.cast("long")).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))))
    lowest = before[-1][0] if before else None
    others = scored.where(~eligible | (F.col("score") < lowest)) if before else scored
    return drawn.drop("reached", "ahead").union(others.withColumn("rank", F.lit(None).cast("long")))
