"""Column profiling in one pass per table.

Each profile reads its table once.  Per-column statistics are computed by one
aggregation with one set of expressions per column and then turned into rows;
per-value statistics unpivot the profiled columns (Spark's ``Expand``) and
aggregate ``(column, value)`` pairs with partial aggregation before the
shuffle, so a column with few distinct values shuffles few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.schema import SENTINELS


def _as_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, value`` rows, one per input row and profiled column."""
    text = _as_text_columns(df, columns)
    return text.unpivot([], list(columns), "column_name", "value")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per distinct value of each column: ``column_name, value, count``.

    NULL is a value; values are compared as text, exactly.
    """
    return _unpivot(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values (NULL included) of each column: ``column_name, value``."""
    return _unpivot(df, columns).distinct()


def _rows_from_struct_array(agg_row: DataFrame, entries: list) -> DataFrame:
    return agg_row.select(F.inline(F.array(*entries)))


def null_profile(df: DataFrame, table_name: str, sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """Per column: ``table_name, column_name, rows, null_count, sentinel_count``.

    ``sentinel_count`` counts exact matches of the sentinel labels in text
    columns (0 for other types).
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.isin(list(sentinels))).alias(f"_s{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_s{i}"))
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                        F.col("_rows").alias("rows"), (F.col("_rows") - F.col(f"_n{i}")).alias("null_count"),
                        F.col(f"_s{i}").alias("sentinel_count"))
               for i, f in enumerate(df.schema.fields)]
    return _rows_from_struct_array(row, entries)


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, log_size: int = 16) -> DataFrame:
    """Estimated distinct non-NULL values per column: ``column_name, approx_distinct`` (double).

    One pass keeps one HyperLogLog sketch of ``2 ** log_size`` registers per
    column, merged across tasks, so memory is fixed whatever the size of the
    table; columns of a few thousand values come out exact.  Values are compared as text, behind a
    fixed letter so that the empty string is a value too.
    """
    columns = list(columns or df.columns)
    marked = [F.concat(F.lit("v"), F.col(f"`{c}`").cast("string")) for c in columns]
    row = df.agg(*(F.hll_sketch_agg(v, F.lit(log_size)).alias(f"_s{i}") for i, v in enumerate(marked)))
    return _rows_from_struct_array(row, [
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.hll_sketch_estimate(f"_s{i}"), F.lit(0)).cast("double").alias("approx_distinct"))
        for i, c in enumerate(columns)])


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values of ``column`` (NULL included) held by at least ``share`` of the
    rows: ``column, approx_count`` (double).

    At most ``1 / share`` values qualify.  Counts are exact: a grouped count
    with partial aggregation.  The row count is the sum of those counts, taken
    as a scalar subquery over the small aggregate, so the table is read once.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return (counts.where(F.col("_n") >= F.lit(share) * total)
                  .select(column, F.col("_n").cast("double").alias("approx_count")))


def with_text_digest(df: DataFrame, keep: Sequence[str] = (), name: str = "_texts") -> DataFrame:
    """``df`` with one SHA-256 digest in place of its text columns, those in ``keep`` excepted.

    Two rows are equal (NULL equal to NULL) exactly when their digests and other
    columns are, so comparing whole rows moves 32 bytes instead of all texts.
    Each text is preceded by its length, so that no two rows run together to the same bytes.
    """
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType) and f.name not in keep]
    if not texts:
        return df
    parts = [F.coalesce(F.concat(F.octet_length(f"`{c}`").cast("string"), F.lit(":"), F.col(f"`{c}`")), F.lit("-"))
             for c in texts]
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in texts],
                     F.unhex(F.sha2(F.concat(*parts), 256)).alias(name))


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, rows, distinct_rows, repeated_rows`` in one aggregation
    pass: rows are grouped on every column (NULL equal to NULL, texts by their
    digest), then the groups and their sizes are summed."""
    narrow = with_text_digest(df)
    groups = narrow.groupBy(*[F.col(f"`{c}`") for c in narrow.columns]).agg(F.count(F.lit(1)).alias("_m"))
    return groups.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
