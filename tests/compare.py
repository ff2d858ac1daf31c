"""Helpers to compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from functools import lru_cache
from pathlib import Path

import duckdb
import pytest

TABLES = [
    "feed_events", "buyer_accounts", "buyer_orders", "order_shipments", "order_products",
    "branches", "holdout_users", "similarity_responses",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v, decimals):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, decimals))
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return (1, v.astimezone(timezone.utc).isoformat())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x, decimals) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), decimals)
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, float(v))
    return (1, str(v))


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def normalized(rows, decimals=6):
    return sorted(tuple(_norm(v, decimals) for v in r) for r in rows)


def diff(spark_rows, duck_rows, decimals=6, show=5):
    a, b = normalized(spark_rows, decimals), normalized(duck_rows, decimals)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return {
        "spark_rows": len(a), "duck_rows": len(b),
        "only_spark": sorted(sa - sb)[:show], "only_duck": sorted(sb - sa)[:show],
    }


@lru_cache(maxsize=None)
def duck_for(base: str):
    return duck(base)


def folder_or_skip(data_root: str, name: str) -> str:
    path = f"{data_root}/{name}"
    if not Path(path).is_dir():
        pytest.skip(f"no {name} tables")
    return path
