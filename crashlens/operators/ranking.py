"""Counting and ranking with a total order.

Every ranking sorts by its measure descending, then by the group keys
ascending, NULLs last for both, so results at a cut-off are the same on every
run and every partitioning.  Top-k cuts plan as ``TakeOrderedAndProject``
(a bounded top-k per task, then a merge of k rows per task), never a full sort
of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def rank_order(measure: str, keys: str | Sequence[str]) -> list[Column]:
    """Sort order of a ranking: measure descending, keys ascending, NULLs last."""
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in _keys(keys)]


def frequency(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per distinct key (NULL is a group), as ``keys..., name``.

    Partial aggregation runs before the shuffle, so a hot key costs one row
    per task, not one per input row.
    """
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, k: int, measure: str, keys: str | Sequence[str]) -> DataFrame:
    """The first ``k`` rows of the ranking."""
    return df.orderBy(*rank_order(measure, keys)).limit(k)


def rank_slice(df: DataFrame, start: int, stop: int, measure: str,
               keys: str | Sequence[str]) -> DataFrame:
    """Ranking positions ``start``..``stop`` (1-based, inclusive)."""
    return df.orderBy(*rank_order(measure, keys)).offset(start - 1).limit(stop - start + 1)


def top_per_group(df: DataFrame, group: str | Sequence[str], measure: str,
                  keys: str | Sequence[str]) -> DataFrame:
    """The first row of the ranking inside each group.

    Use it on aggregated input: the window sorts each group, and Spark pushes
    the ``= 1`` filter into a per-task group limit before the shuffle.
    """
    w = Window.partitionBy(*_keys(group)).orderBy(*rank_order(measure, keys))
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def keep_top_values(df: DataFrame, col: str, top: DataFrame, top_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals a value of ``top``; NULL never matches.

    ``top`` must be a top-k result (at most k rows), so broadcasting it is
    bounded by construction; the semi-join keeps ``df`` where it is.
    """
    top_col = top_col or col
    values = top.select(F.col(top_col).alias("_top_value")).where(F.col("_top_value").isNotNull())
    return df.join(F.broadcast(values), F.col(col) == F.col("_top_value"), "left_semi")
