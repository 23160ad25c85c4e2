"""Helpers comparing Spark results with DuckDB check SQL over the same parquet tables."""

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = [
    "raw_customer", "raw_orders", "raw_lineitem", "raw_part", "run_models", "run_tests",
    "run_invocations", "run_results", "query_history", "check_specs",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, list):
        return tuple(v)
    return v


def rows(records, ordered=False):
    out = [tuple(_norm(x) for x in r) for r in records]
    return out if ordered else sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
