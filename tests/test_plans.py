"""Plan shape: no cartesian products or nested-loop joins, no Python in the
hot path, filters and columns pushed to the scan, and the same results with
ANSI mode on and off."""

from __future__ import annotations

import pytest

from crashlens.plans import explore, persons, profiling, quality, questions, reports, summary
from tests.conftest import as_bag, table_folder


def _all_queries():
    out = []
    for mod in (reports, explore, quality, questions, profiling, persons, summary):
        for name, fn in vars(mod).items():
            if callable(fn) and getattr(fn, "__wrapped__", None) is not None and fn.__module__ == mod.__name__:
                out.append(pytest.param(fn, id=name))
    return out


def _plan(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("query", _all_queries())
def test_no_cartesian_or_python(spark, query):
    plan = _plan(query(spark, table_folder("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_filters_and_columns_reach_the_scan(spark):
    df = reports.fatal_no_airbag_makes(spark, table_folder("sf0.001"))
    plan = _plan(df)
    for pushed in ("EqualTo(PRSN_INJRY_SEV_ID,KILLED)", "EqualTo(PRSN_AIRBAG_ID,NOT DEPLOYED)",
                   "Not(EqualTo(VEH_MAKE_ID,NA))"):
        assert pushed in plan
    assert "ReadSchema: struct<CRASH_ID:bigint,VEH_MAKE_ID:string>" in plan
    assert "ReadSchema: struct<CRASH_ID:bigint,PRSN_INJRY_SEV_ID:string,PRSN_AIRBAG_ID:string>" in plan


def test_fan_out_joins_are_preaggregated(spark):
    plan = _plan(reports.speeding_top_makes(spark, table_folder("sf0.001")))
    # Every join input is an aggregate of one side per crash, never raw rows.
    assert plan.count("HashAggregate") >= 6


@pytest.mark.parametrize("query", _all_queries())
def test_same_result_with_and_without_ansi(spark, query):
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results.append(as_bag(query(spark, table_folder("odd")).collect()))
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[1]


def test_building_a_report_only_reads_footers(spark):
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    reports.speeding_top_makes(spark, table_folder("sf0.001"))
    questions.no_female_crash_states(spark, table_folder("sf0.001"))
    # One small job for each table opened: three by the first report, one by the second.
    assert len(tracker.getJobIdsForGroup(None)) <= before + 4
