"""A stored table that changes by whole versions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from crashlens.sources.versions import read_table, replace_by_key, write_version
from tests.conftest import as_bag


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "k long, v string")


def test_keys_are_replaced_and_added(spark, scratch):
    write_version(_rows(spark, (1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "n")), scratch)
    before = read_table(spark, scratch)
    arriving = _rows(spark, (1, "x"), (3, "y"), (3, "y"), (None, "m"))
    for _ in range(2):  # the second time changes nothing
        replace_by_key(spark, scratch, arriving, "k")
        assert as_bag(read_table(spark, scratch).collect()) == as_bag([(1, "x"), (2, "c"), (2, "c"), (3, "y"), (3, "y"), (None, "m")])
    assert before.count() == 5  # a reader of the old version isn't disturbed
    with pytest.raises(ValueError, match="v"):
        replace_by_key(spark, scratch, arriving.withColumn("v", F.lit(1)), "k")


def test_a_table_must_exist_before_it_is_changed(spark, scratch):
    with pytest.raises(FileNotFoundError):
        replace_by_key(spark, scratch, _rows(spark, (1, "a")), "k")
