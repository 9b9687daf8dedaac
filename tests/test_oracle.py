"""Every analysis that has a SQL statement of its result returns exactly its rows.

The SQL is written in the plain-join form (it builds every unit-person pair),
so it checks the eager-aggregation plans against the definition itself.
"""

from __future__ import annotations

import pytest

from crashlens.plans import explore, persons, profiling, quality, questions, reports, summary
from tests.conftest import as_bag, duck_for, table_folder


def _queries_with_sql():
    found = []
    for mod in (reports, explore, quality, questions, profiling, persons, summary):
        for name, fn in vars(mod).items():
            if (callable(fn) and getattr(fn, "__wrapped__", None) is not None
                    and fn.__module__ == mod.__name__ and hasattr(mod, name.upper() + "_SQL")):
                found.append(pytest.param(fn, getattr(mod, name.upper() + "_SQL"), id=name))
    return found


QUERIES = _queries_with_sql()


def test_every_listed_analysis_has_sql():
    assert len(QUERIES) >= 50


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES)
def test_matches_sql(spark, folder, query, sql):
    path = table_folder(folder)
    got = as_bag(query(spark, path).collect())
    want = as_bag(duck_for(path).execute(sql).fetchall())
    assert got == want
