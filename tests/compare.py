"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb

from tests.conftest import TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_tuple"):
        return round(float(v), digits)
    return v


def _in_utc(v):
    # Spark collects timestamps in the local time of the Python process.
    return v.astimezone(timezone.utc).replace(tzinfo=None) if isinstance(v, datetime) else v


def rows_of_spark(df, columns):
    return [tuple(_norm(_in_utc(r[c]), 6) for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql: str, columns):
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return [tuple(_norm(v, 6) for v in row) for row in rel.fetchall()]


def assert_same_rows(spark_df, con, sql: str, columns=None):
    columns = columns or spark_df.columns
    got = Counter(rows_of_spark(spark_df, columns))
    want = Counter(rows_of_sql(con, sql, columns))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
