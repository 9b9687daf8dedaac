"""CSV reading and the report sink: exact round trips, one file, overwrite."""

from __future__ import annotations

import glob
import os

import pytest

from crashlens import schema
from crashlens.plans import reports
from tests.conftest import table_folder
from tests.rows import table

# Made-up values that are hard to keep through CSV.
AWKWARD_TEXT = ["", None, "  padded  ", 'say "hi", twice', "SPEEDİNG", "ＳＰＥＥＤＩＮＧ", "NA", "01234"]


def _data_files(path):
    return [f for f in glob.glob(os.path.join(path, "*")) if not os.path.basename(f).startswith(("_", "."))
            and not f.endswith(".crc")]


def test_folder_without_a_column_raises_instead_of_answering(spark, scratch):
    persons = spark.read.parquet(f"{table_folder('odd')}/primary_person.parquet")
    persons.drop("DRVR_LIC_TYPE_ID").write.parquet(os.path.join(scratch, "primary_person.parquet"))
    units = spark.read.parquet(f"{table_folder('odd')}/units.parquet")
    units.write.parquet(os.path.join(scratch, "units.parquet"))
    with pytest.raises(schema.MissingColumnError, match="'primary_person' has no column 'DRVR_LIC_TYPE_ID'"):
        reports.hit_and_run_licensed_answer(spark, scratch)
