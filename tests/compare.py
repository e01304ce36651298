"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["movies", "ratings", "tags", "movie_texts", "title_requests", "catalog_feed", "embeddings"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v, decimals: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, decimals) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v), decimals)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, decimals) for x in v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time()).isoformat()
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, decimals: int) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, np.ndarray)) and pd.isna(x)) else x,
                               decimals) for x in rec))
    return sorted(out, key=repr)


def compare(spark_df, con, sql: str, decimals: int = 6) -> tuple[bool, str]:
    left = spark_df.toPandas()
    right = con.execute(sql).df()
    if list(left.columns) != list(right.columns):
        return False, f"columns {list(left.columns)} != {list(right.columns)}"
    a, b = rows_of(left, decimals), rows_of(right, decimals)
    if len(a) != len(b):
        return False, f"rows {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    if bad:
        return False, f"{len(bad)} differing rows, first: {bad[0]}"
    return True, f"{len(a)} rows equal"
