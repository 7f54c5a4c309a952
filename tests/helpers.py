"""Comparison helpers for tests."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

TABLES = ("bookings", "booking_files", "calendar_pages", "view_templates")


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def as_counter(rows) -> collections.Counter:
    return collections.Counter(tuple(normalise(v) for v in row) for row in rows)


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base_dir}/{table}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same_rows(spark_df, columns, rows):
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in columns]
    got = as_counter(tuple(r) for r in spark_df.collect())
    want = as_counter(rows)
    only_spark = list((got - want).elements())[:5]
    only_sql = list((want - got).elements())[:5]
    assert got == want, f"only in Spark: {only_spark}; only in SQL: {only_sql}"


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
