"""Compare a Spark result with an independent DuckDB query over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW = ("branches", "service_catalog", "stock_products", "category_keywords",
       "service_intervals", "shop_customers", "vehicles", "invoices", "invoice_landing")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_match(spark_rows, duck_rows, rel=1e-9, abs_=0.0100001):
    """Order-insensitive comparison of two row lists with float tolerance.

    The default absolute tolerance of one cent covers half-way rounding: Spark
    rounds the decimal text of a double, DuckDB its binary value.
    """
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_), (ra, rb)
            else:
                assert x == y, (ra, rb)


def check_against_sql(df, data_dir: str, sql: str, **tol):
    cols = df.columns
    spark_rows = [tuple(r[c] for c in cols) for r in df.collect()]
    duck_rows = duck(data_dir).execute(sql).fetchall()
    rows_match(spark_rows, duck_rows, **tol)
