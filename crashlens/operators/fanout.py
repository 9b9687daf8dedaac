"""Counting the rows of a many-to-many join without building it.

The crash tables are related only through ``CRASH_ID``, and the reports count
the pairs (or triples) an inner join on that key produces, repeats included.
One crash can hold a large share of all rows (the catch-all crash collects
about a tenth of all units), so the join itself grows with the product of the
per-crash row counts and lands in one task.

Eager aggregation (Yan and Larson, VLDB 1995) gives the same numbers: count
each side per crash and grouping key, join the counts on the crash, and sum
the products.  Each side shuffles at most one row per crash and key, partial
aggregation runs before that shuffle, and a hot crash contributes one row per
distinct key instead of millions of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def keyed_counts(df: DataFrame, on: str | Sequence[str], keys: Sequence[str] = (),
                 name: str = "n") -> DataFrame:
    """Rows per join key and grouping keys: ``on..., keys..., name``."""
    return df.groupBy(*_list(on), *keys).agg(F.count(F.lit(1)).alias(name))


def join_counts(sides: Sequence[tuple[DataFrame, Sequence[str]]], on: str | Sequence[str]) -> DataFrame:
    """Pre-aggregate every side and join the counts on ``on``.

    ``sides`` holds ``(filtered rows, grouping keys taken from that side)``.
    The result has ``on``, every side's keys and ``_pairs``: the number of
    joined rows each combination stands for.
    """
    on = _list(on)
    counted = [keyed_counts(df, on, keys, f"_n{i}") for i, (df, keys) in enumerate(sides)]
    joined = reduce(lambda a, b: a.join(b, on, "inner"), counted)
    weight = reduce(lambda a, b: a * b, [F.col(f"_n{i}") for i in range(len(sides))])
    return joined.select(*on, *[k for _, keys in sides for k in keys],
                         weight.alias("_pairs"))


def pair_count(sides: Sequence[tuple[DataFrame, Sequence[str]]], on: str | Sequence[str],
               by: Sequence[str] = (), name: str = "count") -> DataFrame:
    """Rows of the inner join of ``sides`` on ``on``, counted per ``by``.

    Equal to ``join(...).groupBy(*by).count()`` over the plain join.  With no
    ``by`` it returns one row, 0 when the join is empty.
    """
    pairs = join_counts(sides, on)
    if not by:
        return pairs.agg(F.coalesce(F.sum("_pairs"), F.lit(0)).cast("bigint").alias(name))
    return pairs.groupBy(*by).agg(F.sum("_pairs").cast("bigint").alias(name))
