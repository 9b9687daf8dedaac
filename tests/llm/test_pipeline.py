"""The corpus pipeline and its stages on small tables.  All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, good_quality, mixed_sources, one_of_near_duplicates, run, without_benchmark, without_repeated_lines


def words(n: int, seed: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefgh", k=5)) for _ in range(n)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, stays boolean, version string"


def folder_of(spark, path, texts, items=("nothing of this kind stands anywhere",)):
    """Tables as the stages read them; some columns have names that a stage might use itself."""
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), 7, True, "v") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return spark.read.parquet(f"{path}/documents.parquet")


def test_one_document_of_a_near_duplicate_group_stays(spark, scratch):
    a, b, c = (" ".join(words(60, 50 + i)) for i in range(3))
    rows = [(1, a), (1, a), (1, a + " x"), (1, b), (None, b + " x"), (None, c), (None, c + " x"), (2, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = [(r["doc_id"], r["text"][:20]) for r in one_of_near_duplicates(spark, docs, scratch).collect()]
    assert sorted(kept, key=str) == sorted([(1, a[:20]), (1, b[:20]), (None, c[:20]), (2, "other")], key=str)


def near_copies():
    """Two documents of 14 lines that differ in one."""
    lines = [" ".join(words(6, 100 + i)) for i in range(14)]
    return "\n".join(lines), "\n".join([*lines[:6], " ".join(words(6, 99)), *lines[7:]])


def test_no_fragment_of_a_near_copy_stays(spark, scratch):
    docs = folder_of(spark, scratch, [*near_copies(), " ".join(words(50, 3))])
    cleaned = without_repeated_lines(spark, docs, scratch)
    assert cleaned.where("doc_id = 1").first()["text"].count("\n") < 3
    kept = one_of_near_duplicates(spark, cleaned, scratch)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["row"], r["stays"], r["version"]) for r in kept.collect()) == [(0, 7, True, "v"), (2, 7, True, "v")]


def test_the_pipeline_runs_through(spark, scratch):
    leaked = " ".join(words(20, 5))
    texts = [*near_copies(), None, "", " ".join(words(40, 6)) + " " + leaked, *(" ".join(words(60, 200 + i)) for i in range(40))]
    docs = folder_of(spark, scratch, texts, [leaked])
    mixed = run(spark, scratch)
    ids = {r["doc_id"] for r in mixed.collect()}
    assert mixed.columns == docs.columns and not ids & {1, 4} and {r["count"] for r in mixed.groupBy("doc_id").count().collect()} <= {1, 2}
    assert len(ids & set(range(5, 45))) > 35


def test_every_stage_takes_odd_and_empty_tables(spark, scratch):
    docs = folder_of(spark, scratch, ["", None, "one", " \n\t ", "x" * 50_000, "a b c", "a b c", "a\nb\nc\nd"])
    for _, stage in STAGES:
        for table in (docs, docs.limit(0), docs.union(docs)):
            assert stage(spark, table, scratch).columns == docs.columns
            stage(spark, table, scratch).collect()
    assert good_quality(spark, docs, scratch).count() == docs.count()
    assert without_benchmark(spark, docs, scratch).count() == docs.count()
    assert {r["doc_id"] for r in mixed_sources(spark, docs, scratch).select("doc_id").collect()} <= set(range(8))
