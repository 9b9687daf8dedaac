"""Hand-computed results on small made-up tables: fan-out, NULLs, sentinel
labels, case variants and ties."""

from __future__ import annotations

import pytest

from crashlens.plans import explore, questions, reports
from crashlens.sources.tables import CrashTables
from tests.conftest import as_bag
from tests.rows import tables

@pytest.fixture
def crash_pairs(spark):
    """Crash 1: two units and three persons (two killed, airbag not deployed).
    Crash 2: one unit of make NA and one killed person.  Crash 3: a unit with a
    NULL make and a killed person.  Crash 4: persons only (no units)."""
    return tables(
        spark,
        units=[
            {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_MAKE_ID": "FORD", "VEH_HNR_FL": "Y",
             "VEH_BODY_STYL_ID": "PICKUP"},
            {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_MAKE_ID": "KIA", "VEH_HNR_FL": "y",
             "VEH_BODY_STYL_ID": "OTHER  (EXPLAIN IN NARRATIVE)"},
            {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_MAKE_ID": "NA", "VEH_HNR_FL": "Y",
             "VEH_BODY_STYL_ID": "OTHER (EXPLAIN IN NARRATIVE)"},
            {"CRASH_ID": 3, "UNIT_NBR": 1, "VEH_MAKE_ID": None, "VEH_HNR_FL": "Y"},
        ],
        primary_person=[
            {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": "KILLED",
             "PRSN_AIRBAG_ID": "NOT DEPLOYED", "DRVR_LIC_TYPE_ID": "DRIVER LICENSE",
             "PRSN_ETHNICITY_ID": "WHITE"},
            {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": "KILLED",
             "PRSN_AIRBAG_ID": "NOT DEPLOYED", "DRVR_LIC_TYPE_ID": "COMMERCIAL DRIVER LIC",
             "PRSN_ETHNICITY_ID": "white"},
            {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 2, "PRSN_INJRY_SEV_ID": "NOT INJURED",
             "PRSN_AIRBAG_ID": "not deployed", "DRVR_LIC_TYPE_ID": "COMMERCIAL DRIVER LIC.",
             "PRSN_ETHNICITY_ID": "WHITE"},
            {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": "KILLED",
             "PRSN_AIRBAG_ID": "NOT DEPLOYED", "DRVR_LIC_TYPE_ID": None},
            {"CRASH_ID": 3, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": "KILLED",
             "PRSN_AIRBAG_ID": "NOT DEPLOYED", "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"},
            {"CRASH_ID": 4, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": "KILLED",
             "PRSN_AIRBAG_ID": "NOT DEPLOYED", "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"},
        ],
    )


def test_fatal_makes_count_every_pair_of_a_crash(crash_pairs):
    # Crash 1: 2 killed persons x (FORD, KIA); NA dropped; NULL make fails "!= 'NA'".
    got = as_bag(reports.fatal_no_airbag_makes(crash_pairs).collect())
    assert got == [("FORD", 2), ("KIA", 2)]


def test_fatal_makes_by_own_unit(crash_pairs):
    got = as_bag(questions.fatal_no_airbag_makes_by_unit(crash_pairs).collect())
    assert got == [("FORD", 1), ("KIA", 1)]


def test_hit_and_run_pairs_are_a_bag(crash_pairs):
    # Crash 1: only the 'Y' unit (FORD); licensed persons: DRIVER LICENSE and
    # 'COMMERCIAL DRIVER LIC.' (with the dot).  Crash 3: one pair.
    got = as_bag(reports.hit_and_run_licensed(crash_pairs).collect())
    assert got == [(1, "Y", "COMMERCIAL DRIVER LIC."), (1, "Y", "DRIVER LICENSE"),
                   (3, "Y", "DRIVER LICENSE")]
    assert reports.hit_and_run_licensed_answer(crash_pairs).collect()[0]["count"] == 3
    # By own unit: FORD (crash 1 unit 1) and crash 3 unit 1.
    assert questions.hit_and_run_licensed_by_unit(crash_pairs).collect()[0]["count"] == 2


def test_body_style_exclusion_is_exact(crash_pairs):
    got = as_bag(explore.top_ethnicity_with_count(crash_pairs).collect())
    # Two-space OTHER stays here (only NA and UNKNOWN are excluded); the
    # one-space variant stays in both; 'white' is its own ethnicity.
    assert got == [("OTHER  (EXPLAIN IN NARRATIVE)", "WHITE", 2), ("PICKUP", "WHITE", 2)]
    got7 = as_bag(reports.top_ethnicity_by_body_style(crash_pairs).collect())
    assert got7 == [("PICKUP", "WHITE")]


def test_empty_inputs_give_zero_or_no_rows(spark):
    t = tables(spark)
    assert reports.hit_and_run_licensed_answer(t).collect()[0]["count"] == 0
    assert reports.male_multi_fatality_answer(t).collect()[0]["count"] == 0
    assert reports.non_female_by_state_answer(t).collect() == []
    assert reports.hit_and_run_licensed(t).collect() == []
    assert explore.secondary_damage_count(t).collect()[0]["count"] == 0


def test_ties_at_the_cut_take_the_smallest_keys(spark):
    units = [{"CRASH_ID": 10 + i, "UNIT_NBR": 1, "VEH_MAKE_ID": m}
             for i, m in enumerate(["F", "E", "D", "C", "B", "A", "G", "G"])]
    persons = [{"CRASH_ID": 10 + i, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": "KILLED",
                "PRSN_AIRBAG_ID": "NOT DEPLOYED"} for i in range(8)]
    t = tables(spark, units=units, primary_person=persons)
    got = [tuple(r) for r in reports.fatal_no_airbag_makes(t).collect()]
    assert sorted(got) == [("A", 1), ("B", 1), ("C", 1), ("D", 1), ("G", 2)]
    for parts in (1, 3, 7):
        t2 = CrashTables.of(units=t.units.repartition(parts), primary_person=t.persons)
        assert sorted(tuple(r) for r in reports.fatal_no_airbag_makes(t2).collect()) == sorted(got)


def test_damage_scales_compare_as_text(spark):
    scales = ["DAMAGED 5", "DAMAGED 10", "DAMAGED 4", "UNKNOWN", "damaged 5", "NA",
              "NO DAMAGE", "INVALID VALUE", None]
    units = [{"CRASH_ID": 100 + i, "UNIT_NBR": 1, "VEH_DMAG_SCL_1_ID": s,
              "FIN_RESP_TYPE_ID": "PROOF OF LIABILITY INSURANCE"} for i, s in enumerate(scales)]
    damages = [{"CRASH_ID": 100 + i, "DAMAGED_PROPERTY": "NONE"} for i in range(len(scales))]
    damages += [{"CRASH_ID": 100, "DAMAGED_PROPERTY": "NONE"}, {"CRASH_ID": 101, "DAMAGED_PROPERTY": "NONE1"}]
    t = tables(spark, units=units, damages=damages)
    got = as_bag(reports.insured_severe_no_property(t).select("CRASH_ID", "VEH_DMAG_SCL_1_ID").collect())
    # Crash 100 has two NONE rows, so its unit appears twice.
    assert got == [(100, "DAMAGED 5"), (100, "DAMAGED 5"), (103, "UNKNOWN"), (104, "damaged 5")]
    assert questions.insured_severe_crash_count(t).collect()[0]["crash_count"] == 3


def test_insurance_exact_versus_substring(spark):
    labels = ["PROOF OF LIABILITY INSURANCE", "PROOF OF LIABILITY INSURANCE ",
              "EXPIRED PROOF OF LIABILITY INSURANCE", "proof of liability insurance"]
    units = [{"CRASH_ID": 1, "UNIT_NBR": i, "VEH_DMAG_SCL_2_ID": "DAMAGED 6", "FIN_RESP_TYPE_ID": x}
             for i, x in enumerate(labels)]
    t = tables(spark, units=units, damages=[{"CRASH_ID": 1, "DAMAGED_PROPERTY": "NONE"}])
    assert reports.insured_severe_no_property(t).count() == 1
    assert explore.insured_severe_detail(t).count() == 3


def test_numeric_plate_states_are_dropped(spark):
    states = ["TX", " TX", "98", " 06", "+12", "-3", "1.5", "NA", None, "T9", "00"]
    t = tables(spark, units=[{"CRASH_ID": 1, "UNIT_NBR": i, "VEH_LIC_STATE_ID": s}
                             for i, s in enumerate(states)])
    got = {r[0] for r in explore.plate_state_frequency(t).collect()}
    assert got == {"TX", " TX", "1.5", "NA", None, "T9"}


def test_speeding_triples_multiply_per_crash(spark):
    units = [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_MAKE_ID": "FORD", "VEH_COLOR_ID": "WHI",
              "VEH_LIC_STATE_ID": "TX"},
             {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_MAKE_ID": None, "VEH_COLOR_ID": "BLK",
              "VEH_LIC_STATE_ID": "TX"},
             {"CRASH_ID": 1, "UNIT_NBR": 3, "VEH_MAKE_ID": "KIA", "VEH_COLOR_ID": "BLK",
              "VEH_LIC_STATE_ID": None}]
    persons = [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": n, "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"}
               for n in (1, 2)]
    charges = [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": c}
               for c in ("SPEEDING", "FAIL TO CONTROL SPEED", "speeding", "SPEEDİNG", None)]
    t = tables(spark, units=units, primary_person=persons, charges=charges)
    # 3 speeding charges x 2 persons per unit; KIA's NULL state never matches.
    got = as_bag(explore.speeding_all_makes(t).collect())
    assert got == [("FORD", 6), (None, 6)]


def test_non_female_rows_keep_unknown_and_variants(spark):
    genders = ["MALE", "FEMALE", " FEMALE", "Male", "UNKNOWN", None, "NA"]
    t = tables(spark, primary_person=[{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": i,
                                       "PRSN_GNDR_ID": g, "DRVR_LIC_STATE_ID": None}
                                      for i, g in enumerate(genders)])
    assert as_bag(reports.non_female_by_state(t).collect()) == [(None, 5)]
    assert [tuple(r) for r in reports.non_female_by_state_answer(t).collect()] == [(None,)]


def test_no_female_crash_states_counts_each_crash_once_per_state(spark):
    persons = [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DRVR_LIC_STATE_ID": "Texas"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DRVR_LIC_STATE_ID": "Texas"},
        {"CRASH_ID": 1, "UNIT_NBR": 3, "PRSN_NBR": 1, "PRSN_GNDR_ID": None, "DRVR_LIC_STATE_ID": None},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "FEMALE", "DRVR_LIC_STATE_ID": "Texas"},
        {"CRASH_ID": 2, "UNIT_NBR": 2, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DRVR_LIC_STATE_ID": "Ohio"},
        {"CRASH_ID": 3, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": " FEMALE", "DRVR_LIC_STATE_ID": "Ohio"},
    ]
    t = tables(spark, primary_person=persons)
    assert as_bag(questions.no_female_crash_states(t).collect()) == [("Ohio", 1), ("Texas", 1), (None, 1)]


def test_casualty_ranking_puts_null_sums_last(spark):
    units = [{"CRASH_ID": 1, "UNIT_NBR": i, "VEH_MAKE_ID": m, "TOT_INJRY_CNT": a, "DEATH_CNT": b}
             for i, (m, a, b) in enumerate([("A", 1, 0), ("B", None, 1), ("C", 2, 1), ("C", 1, None),
                                             ("D", 5, 0), ("E", 0, 0), ("NA", 9, 9), (None, 9, 9)])]
    t = tables(spark, units=units)
    assert as_bag(explore.casualties_by_make(t).collect()) == [("A", 1), ("B", None), ("C", 3), ("D", 5),
                                                               ("E", 0)]
    assert as_bag(reports.casualty_makes_3_to_5(t).collect()) == [("A", 1), ("B", None), ("E", 0)]
