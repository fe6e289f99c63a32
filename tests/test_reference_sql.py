"""Each query with reference SQL returns exactly what its SQL states (at sf0.01)."""

from __future__ import annotations

import pytest

from episcope.plans import alerts, cases, forecast, registry, weekly
from episcope.plans.sql import reference_sql
from episcope.streaming import case_stream
from tests.compare import assert_same_rows, duck

MODULES = [weekly, alerts, cases, registry, forecast, case_stream]
SQL = reference_sql()


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    df = job(name)(spark, data_dir)
    rel = duck(data_dir).execute(SQL[name])
    want_cols = [d[0] for d in rel.description]
    assert_same_rows(df.columns, df.collect(), want_cols, rel.fetchall())
