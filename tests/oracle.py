"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["log_fragments", "delivery_records", "feed_payloads", "ip_ledger", "threat_reports",
          "report_archive", "pages", "documents"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 9))
    if isinstance(value, decimal.Decimal):
        return ("num", round(float(value), 9))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dict):
        return ("map", tuple(sorted((norm(k), norm(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(norm(v) for v in value))
    if value is None:
        return ("null",)
    if hasattr(value, "asDict"):
        return norm(tuple(value))
    return ("str", str(value))


def rows_of(records) -> list:
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None):
    got_cols = spark_df.columns
    got = rows_of(spark_df.collect())
    rel = con.sql(sql)
    want_cols = rel.columns
    want = rows_of(rel.fetchall())
    if columns is not None:
        assert got_cols == columns, (got_cols, columns)
    assert got_cols == want_cols, (got_cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:5]
