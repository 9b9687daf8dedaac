"""Questions answered as worded, and stored values that are easily lost.  All
rows are made up for the tests."""

from __future__ import annotations

import datetime

from crashlens.plans import quality, questions
from tests.conftest import as_bag
from tests.rows import tables

BIKE = dict(VEH_BODY_STYL_ID="POLICE MOTORCYCLE")
CAR = dict(VEH_BODY_STYL_ID="PASSENGER CAR, 4-DOOR")
DEAD = dict(PRSN_TYPE_ID="DRIVER", PRSN_INJRY_SEV_ID="KILLED", PRSN_AIRBAG_ID="NOT DEPLOYED")


def test_only_bikes_with_their_own_charge_are_booked(spark):
    t = tables(spark, units=[dict(CRASH_ID=1, UNIT_NBR=1, **BIKE), dict(CRASH_ID=1, UNIT_NBR=1, **BIKE),
                             dict(CRASH_ID=1, UNIT_NBR=2, **BIKE), dict(CRASH_ID=2, UNIT_NBR=1, **CAR)],
               charges=[dict(CRASH_ID=1, UNIT_NBR=1, PRSN_NBR=1), dict(CRASH_ID=1, UNIT_NBR=1, PRSN_NBR=1),
                        dict(CRASH_ID=2, UNIT_NBR=1, PRSN_NBR=1)])
    assert as_bag(questions.two_wheelers_booked(t).collect()) == [(1, 2)]
    assert as_bag(questions.two_wheelers_booked(tables(spark)).collect()) == [(0, 0)]


def test_a_crash_with_killed_males_counts_once(spark):
    t = tables(spark, primary_person=[
        dict(CRASH_ID=1, UNIT_NBR=1, PRSN_NBR=1, PRSN_GNDR_ID=g, DEATH_CNT=n)
        for g, n in [("MALE", 1), ("MALE", 2), ("MALE", None), (None, 1)]] + [
        dict(CRASH_ID=c, UNIT_NBR=1, PRSN_NBR=1, PRSN_GNDR_ID=g, DEATH_CNT=n)
        for c, g, n in [(2, "Male", 1), (3, "FEMALE", 1), (4, "MALE", 0), (5, "MALE", 1)]])
    assert as_bag(questions.male_death_crash_count(t).collect()) == [(2,)]


def test_cars_count_for_the_make_of_the_driver_killed_in_them(spark):
    t = tables(spark, units=[dict(CRASH_ID=1, UNIT_NBR=1, VEH_MAKE_ID="KIA", **CAR),
                             dict(CRASH_ID=1, UNIT_NBR=1, VEH_MAKE_ID="KIA", **CAR),
                             dict(CRASH_ID=1, UNIT_NBR=2, VEH_MAKE_ID="AUDI", **CAR),
                             dict(CRASH_ID=2, UNIT_NBR=1, VEH_MAKE_ID="BMW", **BIKE),
                             dict(CRASH_ID=3, UNIT_NBR=1, VEH_MAKE_ID="NA", **CAR)],
               primary_person=[dict(CRASH_ID=c, UNIT_NBR=1, PRSN_NBR=1, **DEAD) for c in (1, 2, 3)]
               + [dict(CRASH_ID=1, UNIT_NBR=2, PRSN_NBR=1, **{**DEAD, "PRSN_TYPE_ID": "PASSENGER"})])
    assert as_bag(questions.driver_death_no_airbag_car_makes(t).collect()) == [("KIA", 1)]


def test_the_catch_all_crash_does_not_rank(spark):
    t = tables(spark, units=[dict(CRASH_ID=c, UNIT_NBR=1, VEH_MAKE_ID=m, TOT_INJRY_CNT=i, DEATH_CNT=d)
                             for c, m, i, d in [(1, "KIA", 1, 1), (2, "BMW", 2, 0), (9999999, "BMW", 50, 0),
                                                (9999999, "FIAT", 1, 0), (3, "AUDI", 5, None), (4, "NA", 9, 9)]])
    assert as_bag(questions.unit_casualty_ranking_by_crash(t).collect()) == sorted(
        [("KIA", 2, None, 1), ("BMW", 2, 50, 1), ("FIAT", None, 1, 3), ("AUDI", None, None, 3)])


def test_a_zip_followed_by_a_line_break_is_invalid(spark):
    zips = ["78701", "78701\n", "01234", "7870", ""]
    t = tables(spark, primary_person=[dict(CRASH_ID=1, UNIT_NBR=1, PRSN_NBR=1, DRVR_ZIP=z) for z in zips])
    assert sorted(r["DRVR_ZIP"] for r in quality.invalid_driver_zips(t).collect()) == ["", "7870", "78701\n"]
