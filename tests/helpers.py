"""Comparing Spark results with plain SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "order_exports",
    "dim_region",
    "dim_country",
    "dim_category",
    "dim_customer",
    "dim_product",
    "order_detail",
]


def duck_query(sql: str, folder: str, tables=TABLES):
    """Rows and column names of ``sql`` with each table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    con.close()
    return rows, cols


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows):
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same_rows(actual, expected, ordered: bool = False):
    """Equal as multisets (or sequences when ``ordered``), floats to 6 decimals."""
    a, e = normalized(actual), normalized(expected)
    if ordered:
        assert a == e
        return
    ca, ce = Counter(a), Counter(e)
    missing = list((ce - ca).elements())[:5]
    extra = list((ca - ce).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} (sizes {len(a)} vs {len(e)})"


def assert_matches_sql(df, sql: str, folder: str, ordered: bool = False):
    rows, cols = duck_query(sql, folder)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], rows, ordered=ordered)
