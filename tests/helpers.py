"""Helpers for comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["tslog_lines", "schema_columns", "active_player", "login_flow", "player_history", "player_profile",
          "web_hits", "flow_primary", "flow_replica"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(root: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def spark_rows(df, cols: list[str]) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.select(*cols).collect())


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).items())[:n]
    only_b = list((b - a).items())[:n]
    return f"only spark: {only_a}\nonly duckdb: {only_b}"
