"""Row-set comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import duckdb

TABLES = ["states", "recipients", "weekly_reports", "weekly_counts", "line_list",
          "daily_reports", "weather_payloads", "case_registrations", "case_records",
          "case_events", "notifications", "acknowledgements"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if v is None else
                 (1, f"{v:.6g}") if isinstance(v, float) else (1, str(v)) for v in row)


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got_cols: Sequence[str], got: list, want_cols: Sequence[str], want: list,
                     tol: float = 1e-9) -> None:
    assert list(got_cols) == list(want_cols), (got_cols, want_cols)
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for i, (x, y) in enumerate(zip(g, w)):
        assert all(_same(a, b, tol) for a, b in zip(x, y)), f"row {i}: {x} != {y}"
