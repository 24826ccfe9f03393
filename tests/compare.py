"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

LANDED_TABLES = ["cities", "archive_payloads", "current_payloads", "history_store"]


def duckdb_result(table_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        # DuckDB hands DATE columns to pandas as midnight timestamps.
        return v.date() if v.time() == dt.time(0) else v
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def rows_of(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_df: pd.DataFrame, digits: int = 6) -> None:
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    a, b = rows_of(left, digits), rows_of(duck_df, digits)
    assert len(a) == len(b), (len(a), len(b))
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, mismatches[:3]
