"""From raw documents to a training mix, in five stages.

``STAGES`` lists the stages in order.  Each is a function of the session, the
documents that its predecessor kept and the folder of tables, and returns a
DataFrame.  :func:`run` applies them to ``documents``; every result is written
to the cluster's shared folder and read again by the next stage, so a lost
executor costs the stage at hand at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.components import components
from crashlens.llm.decontaminate import drop_contaminated
from crashlens.llm.line_dedup import dedup_lines
from crashlens.llm.near_texts import link_texts
from crashlens.llm.quality import fit_quality, select_documents
from crashlens.llm.source_mix import mix_sources
from crashlens.llm.staging import staged


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier, trained on ``labels``, accepts.

    Null and empty texts are graded like a text without any known feature.
    """
    model = fit_quality(_read(spark, folder, "documents"), _read(spark, folder, "labels"))
    return select_documents(docs, model).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without repeated runs of lines; one left with no words goes."""
    cleaned = dedup_lines(docs).where((F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def _version() -> Column:
    """Tells rows apart by id and text, so repeated and missing ids do no harm."""
    return F.xxhash64("doc_id", "text")


def _earlier_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, version, text``: the full texts of the documents that have lost lines since."""
    full = _read(spark, folder, "documents").select("doc_id", "text")
    was, now = full.select("doc_id", _version().alias("full")), docs.select("doc_id", _version().alias("version"))
    left = now.join(was, F.col("version") == F.col("full"), "left_anti")
    gone = was.join(now.select("version"), F.col("version") == F.col("full"), "left_anti")
    # Where an id is repeated, it may be unclear which text was shortened to which.
    pairs = left.join(gone, "doc_id").groupBy("version").agg(F.count("*").alias("n"), F.min("full").alias("of")).where("n = 1")
    return full.join(staged(pairs, "shortened"), _version() == F.col("of")).select("doc_id", "version", "text")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicate documents one: that with the smallest id.

    A document that lost repeated lines is compared by what is left of it and by its full text in
    ``documents``: of a copy only fragments may be left, which resemble nothing.
    Rows with equal id and text count once.  Documents without words all stay.
    """
    texts = docs.select("doc_id", _version().alias("version"), "text").union(_earlier_texts(spark, docs, folder))
    linked = staged(link_texts(texts).where("n_shingles > 0").select("doc_id", "version", "class_id"), "linked")
    # The two texts of a document tie their classes together.
    both = linked.groupBy("version").agg(F.min("class_id").alias("a"), F.max("class_id").alias("b")).where("a < b")
    tied = components(both.select("a", "b"))
    linked = linked.join(tied, F.col("class_id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "class_id"))
    linked = staged(linked.select("doc_id", "version", "group").distinct(), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "version")).alias("first")
    firsts = staged(linked.groupBy("group").agg(F.count("*").alias("n"), first).where("n > 1").select("group", "first.version"), "firsts")
    copies = (linked.join(firsts.select("group"), "group").select("version").distinct()
              .join(firsts.select("version").distinct(), "version", "left_anti"))
    repeated = docs.groupBy(_version().alias("version")).count().where("count > 1").select("version")

    rows = docs.select(F.struct("*").alias("record"), _version().alias("version"))
    copies, repeated = staged(copies, "copies"), staged(repeated.join(copies, "version", "left_anti"), "repeated")
    once = rows.join(copies.union(repeated), "version", "left_anti")
    return once.union(rows.join(repeated, "version", "left_semi").dropDuplicates(["version"])).select("record.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``; null and empty texts hold none.

    An item of a single common word would stand in most documents: leave such items out of ``benchmark``.
    """
    return drop_contaminated(docs, _read(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents repeated so that sources meet their weights.

    Documents without words count nothing and are taken as often as others of their source.
    """
    return mix_sources(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("near-duplicate join", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` of ``folder``."""
    docs = _read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
