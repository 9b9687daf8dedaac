"""A small hand-made crash extract, checked by eye, with the results of the
reports and explorations on it.  All rows are made up for the test.

Each expectation pins one behaviour: strict thresholds, substring versus
exact matches, fan-out across a crash, NULL groups, ties and sentinels.
"""

from __future__ import annotations

import pytest

from crashlens.plans import explore, profiling, quality, questions, reports
from tests.conftest import as_bag
from tests.rows import tables

_UNIT_COLS = ("CRASH_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID",
              "VEH_HNR_FL", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID",
              "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "TOT_INJRY_CNT", "DEATH_CNT")
_UNITS = [
    (1, "FORD", "PICKUP", "WHI", "TX", "Y", "DAMAGED 5", "NA", "PROOF OF LIABILITY INSURANCE",
     "UNDER INFLUENCE - ALCOHOL", None, 2, 3),
    (1, "HONDA", "MOTORCYCLE", "BLK", "TX", "N", None, "DAMAGED 6", "PROOF OF LIABILITY INSURANCE",
     "NONE", "NA", 3, 1),
    (2, "KIA", "POLICE MOTORCYCLE", "WHI", "98", "Y", "DAMAGED 4", "NO DAMAGE",
     "PROOF OF LIABILITY INSURANCE", None, "UNDER INFLUENCE - ALCOHOL", 2, 1),
    (3, "NA", "OTHER  (EXPLAIN IN NARRATIVE)", "RED", "NA", "N", "DAMAGED 6", "NA",
     "EXPIRED PROOF OF LIABILITY INSURANCE", "UNDER INFLUENCE - ALCOHOL", "NA", 9, 0),
    (4, "AUDI", "VAN", "NA", "TX", None, "INVALID VALUE", None, "PROOF OF LIABILITY INSURANCE",
     "NA", "NA", 3, 0),
    (4, "BMW", "UNKNOWN", "WHI", None, "N", "NA", "NA", None, "NA", "NA", 1, 0),
    (5, "FIAT", None, None, "OK", "Y", "DAMAGED 5", None, "PROOF OF LIABILITY INSURANCE",
     "NA", "NA", None, 7),
]
_PERSON_COLS = ("CRASH_ID", "PRSN_GNDR_ID", "DEATH_CNT", "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID",
                "PRSN_ETHNICITY_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP")
_PERSONS = [
    (1, "MALE", 3, "KILLED", "NOT DEPLOYED", "WHITE", "DRIVER LICENSE", "Texas", "01234"),
    (1, "FEMALE", 0, "NOT INJURED", "NOT DEPLOYED", "ASIAN", "COMMERCIAL DRIVER LIC.", "Ohio", "78701"),
    (2, "MALE", 2, "KILLED", "DEPLOYED, FRONT", "BLACK", "DRIVER LICENSE", "Texas", "78701"),
    (3, "UNKNOWN", 1, "KILLED", "NOT DEPLOYED", "WHITE", "DRIVER LICENSE", None, None),
    (4, None, 0, "NOT INJURED", "NA", "UNKNOWN", "DRIVER LICENSE", "Ohio", "73301"),
]
_CHARGES = [(1, "UNSAFE SPEED"), (1, "SPEEDING"), (1, "speeding"), (2, "SPEEDING"), (3, "SPEEDING"),
            (4, "SPEEDING")]
_DAMAGES = [(1, "NONE"), (1, "FENCE"), (2, "NONE"), (3, "NONE"), (4, "NONE")]


@pytest.fixture(scope="module")
def extract(spark):
    units = [dict(zip(_UNIT_COLS, r), UNIT_NBR=i + 1) for i, r in enumerate(_UNITS)]
    persons = [dict(zip(_PERSON_COLS, r), UNIT_NBR=1, PRSN_NBR=i + 1) for i, r in enumerate(_PERSONS)]
    charges = [{"CRASH_ID": c, "CHARGE": x, "UNIT_NBR": 1, "PRSN_NBR": 1} for c, x in _CHARGES]
    damages = [{"CRASH_ID": c, "DAMAGED_PROPERTY": x} for c, x in _DAMAGES]
    return tables(spark, units=units, primary_person=persons, charges=charges, damages=damages)


def _crash_ids(df):
    return sorted(r["CRASH_ID"] for r in df.select("CRASH_ID").collect())


def test_report_1_threshold_is_strict(extract):
    assert _crash_ids(reports.male_multi_fatality(extract)) == [1]


def test_report_2_includes_police_motorcycles(extract):
    assert _crash_ids(reports.two_wheeler_units(extract)) == [1, 2]


def test_report_3_credits_both_units_and_drops_na(extract):
    assert as_bag(reports.fatal_no_airbag_makes(extract).collect()) == [("FORD", 1), ("HONDA", 1)]


def test_report_4_counts_a_vehicle_per_licensed_person(extract):
    assert _crash_ids(reports.hit_and_run_licensed(extract)) == [1, 1, 2]


def test_report_5_null_gender_dropped_null_state_kept(extract):
    assert as_bag(reports.non_female_by_state(extract).collect()) == [("Texas", 2), (None, 1)]


def test_report_6_tie_and_null_sum_last(extract):
    assert [tuple(r) for r in reports.casualty_makes_3_to_5(extract).collect()] == \
        [("AUDI", 3), ("KIA", 3), ("BMW", 1)]


def test_report_7_ties_go_to_first_name(extract):
    assert as_bag(reports.top_ethnicity_by_body_style(extract).collect()) == [
        ("MOTORCYCLE", "ASIAN"), ("PICKUP", "ASIAN"), ("POLICE MOTORCYCLE", "BLACK")]


def test_report_8_null_factor_does_not_hide_other(extract):
    assert as_bag(reports.alcohol_top_zips(extract).collect()) == [("01234", 1), ("78701", 2)]


def test_report_9_ids_repeat_and_sentinels_fail(extract):
    assert _crash_ids(reports.insured_severe_no_property(extract)) == [1, 1]


def test_report_10_triples(extract):
    assert as_bag(reports.speeding_top_makes(extract).collect()) == [("FORD", 4), ("HONDA", 4), ("NA", 1)]


def test_casualty_ranking_null_hides_deaths(extract):
    assert as_bag(explore.casualties_by_make(extract).collect()) == [
        ("AUDI", 3), ("BMW", 1), ("FIAT", None), ("FORD", 5), ("HONDA", 4), ("KIA", 3)]


def test_top_plate_states_keep_na_and_null(extract):
    assert as_bag(explore.top_25_plate_states(extract).collect()) == [("NA",), ("OK",), ("TX",), (None,)]


def test_motorcycle_counts(extract):
    assert [tuple(r) for r in explore.motorcycle_counts(extract).collect()] == [(2, 1, 1)]


def test_substring_insurance_admits_expired(extract):
    assert _crash_ids(explore.insured_severe_detail(extract)) == [1, 1, 3]


def test_scale_two_sentinels_pass_when_scale_one_rated(extract):
    assert explore.secondary_damage_count(extract).collect()[0]["count"] == 4


@pytest.mark.parametrize("query, expected", [
    (explore.top_state_female, [("Ohio",)]),
    (explore.unit_casualties, [(2, 3, 5), (3, 1, 4), (2, 1, 3), (9, 0, 9), (3, 0, 3), (1, 0, 1), (None, 7, None)]),
    (explore.casualty_makes_5_to_15, [("BMW", 1), ("FIAT", None)]),
    (explore.casualty_makes_6_to_15, [("FIAT", None)]),
    (explore.top_10_colors, [("WHI",), ("BLK",), ("RED",)]),
    (explore.speeding_charge_texts, [("UNSAFE SPEED",), ("SPEEDING",)]),
    (explore.speeding_breakdown, [("WHI", "TX", "FORD", 4), ("BLK", "TX", "HONDA", 4), ("WHI", "98", "KIA", 1),
                                  ("RED", "NA", "NA", 1), ("NA", "TX", "AUDI", 1), ("WHI", None, "BMW", 1)]),
    (explore.valid_license_types, [("DRIVER LICENSE",), ("COMMERCIAL DRIVER LIC.",)]),
    (explore.alcohol_second_factor, [("UNDER INFLUENCE - ALCOHOL",)]),
    (explore.crash_ethnicity_pairs, [(1, "WHITE"), (1, "ASIAN"), (2, "BLACK"), (3, "WHITE"), (4, "UNKNOWN")]),
    (explore.table_row_counts, [("primary_person", 5), ("damages", 5), ("endorsements", 0)]),
    (quality.crash_fanout, [(1, 2, 2, 3, 2, 4), (2, 1, 1, 1, 1, 1), (3, 1, 1, 1, 1, 1), (4, 2, 1, 1, 1, 2),
                            (5, 1, 0, 0, 0, 0)]),
    (quality.person_unit_orphans, [(2, 1, 3), (3, 1, 4), (4, 1, 5)]),
    (questions.crashes_over_two_male_deaths, [(1, 3)]),
    (questions.female_crash_top_state, [("Ohio", 1)]),
    (questions.speeding_top_makes_by_own_unit, [("FORD", 2)]),
    (questions.alcohol_crash_zips, [("01234", 1), ("78701", 1)]),
    (questions.top_ethnicity_by_own_body_style, [("PICKUP", "ASIAN", 1)]),
], ids=lambda p: getattr(p, "__name__", ""))
def test_expected_rows(extract, query, expected):
    assert as_bag(query(extract).collect()) == as_bag(expected)


def test_parked_flags_keep_repeats_and_odd_values(spark):
    t = tables(spark, units=[{"VEH_PARKED_FL": f} for f in ("Y", "Y", "N", "", None)])
    assert as_bag(explore.parked_flag_present(t).collect()) == [("",), ("N",), ("Y",), ("Y",)]


def test_amended_units_include_those_without_a_number(spark):
    rows = [(1, 1, "FORD"), (1, 1, "FORD"), (1, 1, "KIA"), (1, 2, "KIA"), (1, 2, "KIA"), (2, None, "KIA"), (2, None, None)]
    t = tables(spark, units=[{"CRASH_ID": c, "UNIT_NBR": n, "VEH_MAKE_ID": m} for c, n, m in rows])
    assert as_bag(quality.amended_unit_records(t).collect()) == [(1, 1, 2, 3), (2, None, 2, 2)]


def test_amended_units_shuffle_no_texts(spark):
    units = [{"CRASH_ID": 1, "UNIT_NBR": 1, "VIN": v} for v in ("A", "A", "B")]
    plan = quality.amended_unit_records(tables(spark, units=units))._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "VIN" in line]


def test_rows_of_crashes_without_units_are_counted_per_table(spark):
    t = tables(spark, units=[{"CRASH_ID": 1}], primary_person=[{"CRASH_ID": c} for c in (1, 2, 2)],
               charges=[{"CRASH_ID": 3}], damages=[{"CRASH_ID": 1}], restrictions=[{"CRASH_ID": 2}])
    assert as_bag(quality.orphan_crash_refs(t).collect()) == [
        ("charges", 3, 1), ("primary_person", 2, 2), ("restrictions", 2, 1)]


def test_states_ranked_by_offences_differ_from_those_ranked_by_vehicles(spark):
    """ZZ has one vehicle, so it is 26th by vehicles; its three charges put it first by offences."""
    units = [{"CRASH_ID": i, "VEH_LIC_STATE_ID": f"S{i:02}", "VEH_MAKE_ID": "FORD", "VEH_COLOR_ID": "RED"} for i in range(25)] * 2
    units.append({"CRASH_ID": 99, "VEH_LIC_STATE_ID": "ZZ", "VEH_MAKE_ID": "KIA", "VEH_COLOR_ID": "RED"})
    persons = [{"CRASH_ID": c, "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"} for c in (*range(25), 99)]
    charges = [{"CRASH_ID": c, "CHARGE": "SPEEDING"} for c in (*range(24), 99, 99, 99)]
    t = tables(spark, units=units, primary_person=persons, charges=charges)
    assert as_bag(reports.speeding_top_makes(t).collect()) == [("FORD", 48)]
    assert as_bag(explore.speeding_top_makes_by_offence_states(t).collect()) == [("FORD", 48), ("KIA", 3)]


def test_column_domains_list_null_once(spark):
    t = tables(spark, units=[{"VEH_COLOR_ID": "RED", "VEH_BODY_STYL_ID": s} for s in ("VAN", None, None)],
               primary_person=[{"DRVR_ZIP": "78701"}] * 2)
    assert as_bag(explore.column_domains(t).collect()) == as_bag([
        ("VEH_COLOR_ID", "RED"), ("VEH_BODY_STYL_ID", "VAN"), ("VEH_BODY_STYL_ID", None),
        ("CONTRIB_FACTR_P1_ID", None), ("VEH_DMAG_SCL_2_ID", None), ("DRVR_ZIP", "78701")])


def test_null_profile_counts_only_whole_sentinels(spark):
    t = tables(spark, damages=[{"CRASH_ID": 1, "DAMAGED_PROPERTY": p} for p in ("NA", "UNKNOWN", "NATIONAL SIGN", "", None)])
    found = quality.column_null_profile(t).where("table_name = 'damages'").collect()
    assert as_bag(found) == [("damages", "CRASH_ID", 5, 0, 0), ("damages", "DAMAGED_PROPERTY", 5, 1, 2)]


def test_licence_labels_count_each_unit_once(spark):
    def rows(column, *values):
        return [{"CRASH_ID": c, "UNIT_NBR": n, column: v} for c, n, v in values]
    t = tables(spark, endorsements=rows("DRVR_LIC_ENDORS_ID", (1, 1, "NONE"), (1, 1, "NONE"), (1, 2, "NONE"), (2, 1, None)),
               restrictions=rows("DRVR_LIC_RESTRIC_ID", (1, 1, "NONE")),
               units=rows("VEH_HNR_FL", (1, 1, "Y"), (1, 1, "Y"), (1, 2, "N")),
               charges=rows("CHARGE", (1, 1, "SPEEDING"), (1, 1, "SPEEDING"), (1, 2, "NO LICENCE"), (2, 1, "UNSAFE SPEED")))
    assert as_bag(questions.licence_label_profile(t).collect()) == as_bag([
        ("endorsement", "NONE", 2, 1, 1), ("endorsement", None, 1, 0, 1), ("restriction", "NONE", 1, 1, 1)])


def test_value_counts_keep_null(spark):
    t = tables(spark, units=[{"VEH_MAKE_ID": m} for m in ("FORD", "FORD", None)], primary_person=[{"PRSN_GNDR_ID": "MALE"}])
    found = profiling.column_value_counts(t).where("column_name in ('VEH_MAKE_ID', 'PRSN_GNDR_ID')").collect()
    assert as_bag(found) == as_bag([("VEH_MAKE_ID", "FORD", 2), ("VEH_MAKE_ID", None, 1), ("PRSN_GNDR_ID", "MALE", 1)])
