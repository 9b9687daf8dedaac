"""Removal of repeated lines by overlapping windows of consecutive lines.

Every run of three consecutive lines that are not blank is hashed.  A run met
more than once in the corpus is kept where it comes first, by document id and
position; the lines that its later occurrences cover, merged per document, are
removed.  The first occurrence of every distinct line always stays: a run that
covers it would have an earlier copy, and with it an earlier copy of the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.staging import let, staged, with_results


WHITE_SPACE = " \t\r\x0b\x0c\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _line_runs(text: Column, width: int) -> Column:
    """``(positions, h1, h2)`` of each run of ``width`` non-blank lines."""
    lines = F.transform(F.split(text, "\n"), lambda x, i: F.struct(i.alias("i"), F.btrim(x, F.lit(WHITE_SPACE)).alias("x")))

    def run(filled: Column, k: Column) -> Column:
        members = [filled[k + j]["x"] for j in range(width)]
        return F.struct(F.array(*(filled[k + j]["i"] for j in range(width))).alias("positions"),
                        F.xxhash64(*members).alias("h1"), F.xxhash64(F.lit(1), *members).alias("h2"))

    return let(F.filter(lines, lambda e: e["x"] != ""), lambda filled: F.transform(
        F.when(F.size(filled) >= width, F.sequence(F.lit(0), F.size(filled) - width)), lambda k: run(filled, k)))


def dedup_lines(docs: DataFrame, width: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated runs of lines removed from ``text``.

    Adds ``n_lines_removed`` (long).  Lines are compared without surrounding
    white space; those with nothing else are blank and stay where they are.  Texts with fewer than ``width``
    filled lines, null and empty ones are returned unchanged.  Rows with equal
    id and text count as one document and share its result; a null id comes
    before all others.
    """
    rows = docs.select(F.struct("*").alias("record"), docs[doc_id].alias("id"), docs[text].alias("text"),
                       F.xxhash64(docs[doc_id], docs[text]).alias("version"))
    runs = (rows.select("id", "version", F.explode(_line_runs(F.col("text"), width)).alias("run"))
            .select("id", "version", "run.*"))
    place = F.struct("id", "version", F.col("positions")[0])
    # As a table of its own, the other side of the join is dealt anew: a run that stands in
    # very many documents can then be split over tasks.
    first = staged(runs.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first <> last").select("h1", "h2", "first"), "repeated-lines")
    covered = (runs.join(first, ["h1", "h2"]).where(~place.eqNullSafe(F.col("first")))
               .select("id", "version", F.explode("positions").alias("line"))
               .groupBy("id", "version").agg(F.collect_set("line").alias("covered"))
               .withColumnsRenamed({"id": "of", "version": "of_version"}))
    joined = rows.join(covered, (F.col("version") == F.col("of_version")) & F.col("id").eqNullSafe(F.col("of")), "left")
    uncovered = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("covered")), lambda i: lines[i]), "\n"))
    cleaned = F.when(F.col("covered").isNull(), F.col("text")).otherwise(uncovered)
    removed = F.when(F.col("covered").isNull(), F.lit(0)).otherwise(F.size("covered")).cast("long")
    return with_results(joined, "record", **{text: cleaned, "n_lines_removed": removed}).select(
        *docs.columns, *(() if "n_lines_removed" in docs.columns else ("n_lines_removed",)))
