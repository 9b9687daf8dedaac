"""Streaming jobs across a stop and restart: every row once, counts exact."""

from __future__ import annotations

import os

import pytest

from crashlens.plans import explore
from crashlens.sources.tables import CrashTables
from crashlens.streaming import jobs
from tests.conftest import as_bag, table_folder


def _drops(spark, table):
    df = spark.read.parquet(f"{table_folder('sf0.001')}/{table}.parquet")
    return df, df.randomSplit([0.6, 0.4], 11)


def _run_twice(df_drops, source, start):
    first, second = df_drops
    first.repartition(2).write.mode("append").parquet(source)
    jobs.run_to_end(start())
    jobs.run_to_end(start())
    second.repartition(3).write.mode("append").parquet(source)
    jobs.run_to_end(start())


def test_ingest_keeps_every_row_once(spark, scratch):
    units, drops = _drops(spark, "units")
    source, sink, ckpt = (os.path.join(scratch, p) for p in ("src", "sink", "ckpt"))
    _run_twice(drops, source, lambda: jobs.ingest_units(spark, source, sink, ckpt))
    got = spark.read.parquet(sink)
    assert got.dtypes == units.dtypes
    assert as_bag(got.collect()) == as_bag(units.collect())


def test_running_make_counts_after_restart(spark, scratch):
    units, drops = _drops(spark, "units")
    source, sink, ckpt = (os.path.join(scratch, p) for p in ("src", "sink", "ckpt"))
    _run_twice(drops, source, lambda: jobs.running_make_counts(spark, source, sink, ckpt, max_files_per_trigger=1))
    want = explore.make_frequency(spark, table_folder("sf0.001"))
    assert as_bag(jobs.read_counts(spark, sink).collect()) == as_bag(want.collect())


def test_speeding_stream_equals_batch(spark, scratch):
    charges, drops = _drops(spark, "charges")
    tables = CrashTables.from_folder(spark, table_folder("sf0.001"))
    source, sink, ckpt = (os.path.join(scratch, p) for p in ("src", "sink", "ckpt"))
    _run_twice(drops, source, lambda: jobs.speeding_makes_stream(
        spark, tables, source, sink, ckpt, os.path.join(scratch, "weights")))
    want = explore.speeding_all_makes(tables)
    assert as_bag(jobs.read_counts(spark, sink).collect()) == as_bag(want.collect())


def test_restart_keeps_the_stored_weights(spark, scratch):
    _, drops = _drops(spark, "charges")
    tables = CrashTables.from_folder(spark, table_folder("sf0.001"))
    source, sink, ckpt, weights = (os.path.join(scratch, p) for p in ("src", "sink", "ckpt", "weights"))
    files = []

    def start():
        query = jobs.speeding_makes_stream(spark, tables, source, sink, ckpt, weights)
        files.append(sorted(os.listdir(weights)))
        return query

    _run_twice(drops, source, start)
    assert files[0] == files[1] == files[2]


def test_counts_come_from_the_newest_finished_table(spark, scratch):
    for batch, make in enumerate(("OLD", "NEW", "TORN")):
        spark.createDataFrame([(make, 1)], "VEH_MAKE_ID string, count long").write.parquet(f"{scratch}/batch={batch:012d}")
    os.remove(f"{scratch}/batch={2:012d}/_SUCCESS")
    assert [tuple(r) for r in jobs.read_counts(spark, scratch).collect()] == [("NEW", 1)]


def test_interval_trigger_runs_until_stopped(spark, scratch):
    units = spark.read.parquet(f"{table_folder('sf0.001')}/units.parquet")
    source, sink, ckpt = (os.path.join(scratch, p) for p in ("src", "sink", "ckpt"))
    units.repartition(2).write.parquet(source)
    query = jobs.ingest_units(spark, source, sink, ckpt, trigger="interval", interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert as_bag(spark.read.parquet(sink).collect()) == as_bag(units.collect())
    with pytest.raises(ValueError, match="trigger must be"):
        jobs.ingest_units(spark, source, sink, ckpt, trigger="sometimes")
