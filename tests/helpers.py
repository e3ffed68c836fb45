"""Comparison helpers: results as multisets of plain Python values."""

from __future__ import annotations

import decimal
from collections import Counter

import duckdb

TABLES = (
    "staff", "plans", "members", "payments", "products", "tickets", "ticket_lines",
    "checkins", "activity_log", "requests", "cart_events",
)


def _plain(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.01"))
    if isinstance(value, dict):
        return tuple((k, _plain(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple((k, _plain(v)) for k, v in value.asDict().items())
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(_plain(v) for v in row) for row in df.collect())


def duckdb_rows(folder: str, sql: str) -> tuple[Counter, list[str]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    columns = list(rel.columns)
    rows = Counter(tuple(_plain(v) for v in row) for row in rel.fetchall())
    return rows, columns


def assert_same(df, folder: str, sql: str) -> None:
    expected, columns = duckdb_rows(folder, sql)
    assert df.columns == columns, (df.columns, columns)
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}"
    )
