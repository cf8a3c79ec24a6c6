"""Helpers to compare a Spark result with rows from DuckDB as order-free multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from headway.sources.tables import TIMETABLE_TABLES, REALTIME_TABLES, table_path


def normalize(value):
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict") and isinstance(value, tuple):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        return round(value.timestamp(), 3)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df) -> Counter:
    return Counter(normalize(tuple(r)) for r in df.collect())


def duckdb_rows(archive_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TIMETABLE_TABLES + REALTIME_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(archive_dir, name)}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return Counter(normalize(tuple(r)) for r in rows)


def difference(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in Spark: {only_left}\nonly in SQL: {only_right}"
