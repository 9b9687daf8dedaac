"""Cleaned, standardised and summarised tables.  All rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.plans import cleaning, persons, summary
from crashlens.sources.tables import CrashTables
from tests.conftest import as_bag, duck_for, table_folder
from tests.rows import tables

STORED = [(cleaning.clean_crash_tables, cleaning.CLEAN_CRASH_TABLES_SQL), (cleaning.standard_labels, cleaning.STANDARD_LABELS_SQL),
          (summary.stored_crash_summary, summary.CRASH_SUMMARY_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", STORED)
def test_stored_results_match_sql(spark, folder, job, sql):
    path = table_folder(folder)
    assert as_bag(job(spark, path).collect()) == as_bag(duck_for(path).execute(sql).fetchall())


def test_each_row_goes_to_one_place_and_clean_tables_stay(spark, scratch):
    source = CrashTables.from_folder(spark, table_folder("odd"))
    cleaning.split_tables(source, f"{scratch}/first")
    parts = [cleaning.read_part(spark, f"{scratch}/first", p) for p in (cleaning.CLEAN, cleaning.CATCH_ALL, cleaning.UNLINKED)]
    for name in schema.TABLES:
        stored = [p.table(name) for p in parts]
        assert stored[0].schema == source.table(name).schema
        assert as_bag(r for p in stored for r in p.collect()) == as_bag(source.table(name).distinct().collect())
    again = cleaning.split_tables(parts[0], f"{scratch}/second").collect()
    assert all(r["rows"] == r["clean_rows"] for r in again) and len(again) == 6


def test_the_work_is_spread_by_the_number_of_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 3)
    t = tables(spark, units=[{"CRASH_ID": i} for i in range(40)] * 2, charges=[{"CRASH_ID": i} for i in range(20, 60)] * 2)
    got = {r["table_name"]: tuple(r)[1:] for r in cleaning.split_tables(t, scratch).collect()}
    assert got["units"] == (80, 40, 0, 0, 40) and got["charges"] == (80, 40, 0, 20, 20)
    assert all(len(spark.read.parquet(f"{scratch}/{name}").inputFiles()) > 8 for name in ("units", "charges"))


def test_rows_of_no_known_crash_are_set_aside(spark, scratch):
    t = tables(spark, units=[{"CRASH_ID": 1}, {"CRASH_ID": 1}, {"CRASH_ID": 9_999_999}],
               damages=[{"CRASH_ID": 1}, {"CRASH_ID": 2}, {"CRASH_ID": 2}, {"CRASH_ID": None}, {"CRASH_ID": 9_999_999}])
    got = {r["table_name"]: tuple(r)[1:] for r in cleaning.split_tables(t, scratch).collect()}
    assert got["units"] == (3, 1, 1, 0, 1) and got["damages"] == (5, 1, 1, 2, 1) and got["charges"] == (0, 0, 0, 0, 0)


def test_the_most_frequent_spelling_becomes_standard(spark, scratch):
    makes = ["FORD", "FORD", "Ford", " ford\t", "KIA  X", "KIA X", "ÉX", "éX", None, "FORD."]
    t = tables(spark, units=[{"CRASH_ID": i, "VEH_MAKE_ID": m, "VIN": "a"} for i, m in enumerate(makes)] + [{"CRASH_ID": 10, "VIN": "A"}])
    got = {(r["value"], r["standard"], r["rows"]) for r in cleaning.standardise_labels(t, scratch).collect()}
    assert got == {("Ford", "FORD", 1), (" ford\t", "FORD", 1), ("KIA X", "KIA  X", 1)}
    stored = CrashTables.from_folder(spark, scratch)
    assert [r["VEH_MAKE_ID"] for r in stored.units.orderBy("CRASH_ID").collect()] == [
        "FORD", "FORD", "FORD", "FORD", "KIA  X", "KIA  X", "ÉX", "éX", None, "FORD.", None]
    assert cleaning.standardise_labels(stored, f"{scratch}/again").isEmpty()


def test_the_summary_ignores_copies_and_counts_items(spark):
    t = tables(spark, units=[{"CRASH_ID": 1, "UNIT_NBR": 1, "CONTRIB_FACTR_2_ID": "HAD ALCOHOL"}, {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_HNR_FL": "Y"},
                             {"CRASH_ID": 1, "UNIT_NBR": 2}],
               primary_person=[{"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": s} for s in ("KILLED", "NA", None)],
               charges=[{"CRASH_ID": 1, "CHARGE": "SPEEDING"}, {"CRASH_ID": 1, "CHARGE": "speeding"}])
    doubled = CrashTables.of(**{n: t.table(n).union(t.table(n)) for n in schema.TABLES})
    for source in (t, doubled):
        got = {tuple(r) for r in summary.crash_summary(source).collect()}
        assert got == {(1, 2, 0, 0, 2, 0, 0, 0, True, True, True), (2, 0, 1, 1, 0, 0, 0, 0, False, False, False)}


def test_the_summary_spreads_a_large_crash(spark):
    plan = spark._jvm.PythonSQLUtils.explainString(
        summary.crash_summary(spark, table_folder("sf0.001"))._jdf.queryExecution(), "formatted")
    assert "hashpartitioning(CRASH_ID" in plan and "Join" not in plan
    assert "partial_sum" in plan


def test_protection_and_offences_by_hand(spark):
    rows = [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": n, "PRSN_EJCT_ID": e, "PRSN_INJRY_SEV_ID": s}
            for n, e, s in [(1, "YES", "KILLED"), (2, "YES", None), (3, "NO", "KILLED"), (4, "NO", "NA"), (5, "NO", "NA"), (5, None, "NA")]]
    charges = [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": n, "CHARGE": c}
               for n, c in [(1, "Speeding  20 over"), (1, "speeding 35 OVER"), (1, "DWI"), (2, "DWI "), (3, "X"), (4, None)]]
    t = tables(spark, primary_person=rows, charges=charges)
    risk = {r["value"]: (r["persons"], r["killed"], r["death_rate"], r["relative_risk"])
            for r in persons.death_risk_by_protection(t).collect() if r["column_name"] == "PRSN_EJCT_ID"}
    assert risk == {"YES": (2, 1, 0.5, pytest.approx(1.5)), "NO": (3, 1, pytest.approx(1 / 3), pytest.approx(2 / 3)), None: (1, 0, 0.0, 0.0)}
    assert [tuple(r) for r in persons.charges_filed_together(t).collect()] == [("DWI", "SPEEDING # OVER", 1, 1.5)]
