"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime

import duckdb

TABLES = ("category_translation", "products", "sellers", "customers", "shop_orders", "order_items",
          "order_payments", "order_reviews", "geolocation", "order_changes")


def data_root(sf: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{sf}"


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return _norm(float(v))
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def assert_same(df, con, sql: str):
    names, expected = rows_of_duck(con, sql)
    assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(expected.values())}; "
                             f"missing {missing}; extra {extra}")
