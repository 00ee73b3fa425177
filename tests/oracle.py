"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["shop_registry", "shop_sales", "promotions", "sales_file_lines",
          "registry_snapshots"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), digits)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, duck_rows, digits: int = 6, show: int = 5) -> str:
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (f"spark={sum(a.values())} duckdb={sum(b.values())} rows; "
            f"only spark: {list(only_a.items())[:show]}; only duckdb: {list(only_b.items())[:show]}")
