"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["meter_readings", "meters", "view_requests", "comparison_requests", "report_requests"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6) + 0.0
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    return value


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same(df, tables_dir: str, sql: str) -> int:
    """Assert that a Spark DataFrame and a DuckDB statement give the same rows."""
    columns, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == columns, (df.columns, columns)
    got = normalise(df.collect())
    want = normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
    return len(got)
