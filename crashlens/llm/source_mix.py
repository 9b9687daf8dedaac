"""Mixing the sources of a corpus to target weights.

Tokens are summed per source; the targets and the sums give each source a
repetition rate.  Every document is then taken floor(rate) times, and once
more with a probability equal to the rate's fraction, drawn from a hash of the
document, so that reruns and recomputed tasks agree.  A source of few or very
unequal documents would miss its target by chance, so the limit below which a
draw counts is set from the words at each draw, one size of documents after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crashlens.llm.staging import staged, with_results
from crashlens.llm.texts import count_words, slices

CLASSES, DRAWS = 32, 1 << 10


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   cap: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` per source.

    Sources in code point order, null last, weigh ``weights``, repeating.
    Together they get ``share`` times all sizes.  No target passes ``cap``
    times its source's size: the excess goes to the others by weight.  In the
    order of the level at which a source reaches its cap, the capped ones come
    first; the shared level is that of the first source that stays below its cap.
    """
    n = len(weights)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % n + 1).cast("int"))
    rows = sizes.select("source", F.col("source_size").cast("long").alias("source_size"), weight.alias("weight"))
    rows = rows.withColumn("most", F.col("source_size") * F.lit(cap))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    total = F.sum("source_size").over(all_rows) * F.lit(share)
    level = ((total - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    rows = rows.withColumn("level", level)
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    rows = rows.withColumn("shared", F.max(open_level).over(all_rows))
    target = F.least("most", F.coalesce(F.col("shared") * F.col("weight"), F.col("most")))
    return rows.select("source", "source_size", target.alias("target"))


def count_sizes(docs: DataFrame, text: str = "text", output: str = "size") -> DataFrame:
    """``docs`` with the number of words of each text (null: 0) in place of the text."""
    kept = docs.drop(output)
    schema = StructType([*(f for f in kept.schema if f.name != text), StructField(output, LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [count_words(part.column(text)) for part in slices(batch, text)]
            rest = batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]), pa.int64())],
                [*rest.schema.names, output])

    return kept.mapInArrow(count, schema)


def size_class(text: Column) -> Column:
    """The class of a text by its bytes, each twice as large as the one before."""
    return F.floor(F.log2(F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1))).cast("int")


def _draw(doc_id: Column, seed: int) -> Column:
    """A number below :data:`DRAWS`, the same on every run."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(DRAWS)).cast("int")


def choose_draws(sizes: np.ndarray, share: float) -> np.ndarray:
    """For each size class the draws below which documents are taken once more.

    ``sizes`` has the words by size class and draw.  From the largest class
    down, each takes as many draws as bring the words taken so far nearest to ``share`` of
    all so far, so that small documents make up for what large ones miss.
    """
    limits, missing = np.zeros(len(sizes), np.int64), 0.0
    for k in range(len(sizes) - 1, -1, -1):
        taken = np.concatenate([[0.0], np.cumsum(sizes[k])])
        missing += share * taken[-1]
        limits[k] = np.abs(taken - missing).argmin()
        missing -= taken[limits[k]]
    return limits


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, cap: float = 2.0, seed: int = 17,
             doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """``of, source_size, target, times, limits``: how often each source's documents are taken.

    ``docs`` has ``size`` (words) and ``class`` (:func:`size_class`) of every document of the
    corpus.  All are taken ``times`` times, those of a class whose draw is below its limit
    once more.  The documents of a source without words are taken once.
    """
    rows = docs.select(docs[source].alias("source"), "size", "class", _draw(docs[doc_id], seed).alias("draw"))
    counts = rows.groupBy("source", "class", "draw").agg(F.sum("size").alias("size"))
    targets = source_targets(counts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, cap)

    def limits(counts: pd.DataFrame) -> pd.DataFrame:
        size, target = int(counts["source_size"].iloc[0]), float(counts["target"].iloc[0])
        rate = target / size if size else 1.0
        table = np.zeros((CLASSES, DRAWS))
        table[counts["class"], counts["draw"]] = counts["size"]
        return pd.DataFrame({"of": counts["source"].iloc[:1], "source_size": [size], "target": [target], "times": [int(rate)],
                             "limits": [choose_draws(table, rate - int(rate)).tolist()]})

    kind = docs.select(docs[source]).schema[0].dataType.simpleString()
    known = counts.join(F.broadcast(targets.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    return known.groupBy("source").applyInPandas(limits, f"of {kind}, source_size long, target double, times int, limits array<int>")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 17, doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` (with ``class``) with ``source_size``, ``target`` and ``copies`` by a plan of :func:`plan_mix`.

    A null source is a source of its own.  Rows with equal ids share their
    draw.  Columns of these names are replaced.  The plan has one row per source and is sent to every task.
    """
    rows = docs.select(F.struct("*").alias("record"), docs[source].alias("source"), _draw(docs[doc_id], seed).alias("draw"), "class")
    rows = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")), "left")
    copies = F.col("times") + (F.col("draw") < F.get("limits", "class")).cast("int")
    return with_results(rows, "record", source_size=F.col("source_size"), target=F.col("target"), copies=copies)


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
                seed: int = 17, **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document repeated as
    :func:`plan_mix` decides (``options`` are passed on)."""
    packed = docs.select(F.struct("*").alias("record"), docs[doc_id].alias("doc_id"), docs[source].alias("source"),
                         size_class(docs[text]).alias("class"))
    sized = count_sizes(docs.select(docs[doc_id].alias("doc_id"), docs[source].alias("source"), size_class(docs[text]).alias("class"),
                                    docs[text].alias("text")))
    planned = with_copies(packed, staged(plan_mix(sized, seed=seed, **options), "mix-plan"), seed)
    times = F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies")))
    return planned.select("record", F.explode(times)).select("record.*")
