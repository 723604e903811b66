"""Comparing Spark results with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "survey_rows",
    "weekly_survey",
    "survey_archives",
    "ingest_log",
    "fuel_prices",
    "category_domain",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _exact(v):
    return _norm(v, 17)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same_rows(actual_rows, expected_rows, columns=None):
    """Multiset equality of rows, floats compared to ~9 significant digits."""
    actual = [tuple(_norm(v) for v in r) for r in actual_rows]
    expected = [tuple(_norm(v) for v in r) for r in expected_rows]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if Counter(actual) == Counter(expected):
        return
    def coarse(r):
        return _key(tuple(_norm(v, 6) for v in r))

    a_sorted = sorted((tuple(_exact(v) for v in r) for r in actual_rows), key=coarse)
    e_sorted = sorted((tuple(_exact(v) for v in r) for r in expected_rows), key=coarse)
    for a, e in zip(a_sorted, e_sorted):
        assert _close(a, e), f"row differs: {a} != {e} (columns {columns})"


def compare_with_sql(df, sql: str, data_dir: str, columns_only: bool = False):
    """Run ``df`` and ``sql`` and assert the same columns and rows."""
    con = duck(data_dir)
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns), f"{df.columns} != {rel.columns}"
    assert_same_rows(df.collect(), rel.fetchall(), df.columns)
