"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "raw_weather", "dim_city", "dim_weather_condition", "fact_weather_readings",
    "staging", "locations", "gazetteer", "fetched",
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    return value


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol
        except (TypeError, ValueError):
            return False
    return a == b


def compare(spark_df, sql: str, folder: str, tol: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    left = spark_df.toPandas()
    right = duck(folder).execute(sql).df()
    problems = []
    if list(left.columns) != list(right.columns):
        problems.append(f"columns differ: {list(left.columns)} vs {list(right.columns)}")
        return problems
    a, b = rows(left), rows(right)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    unmatched = []
    bset = list(b)
    for ra in a:
        if ra in bset:
            bset.remove(ra)
            continue
        hit = next((rb for rb in bset if all(_close(x, y, tol) for x, y in zip(ra, rb))), None)
        if hit is None:
            unmatched.append(ra)
        else:
            bset.remove(hit)
    if unmatched:
        problems.append(f"{len(unmatched)} spark rows unmatched, e.g. {unmatched[:2]}; sql-only e.g. {bset[:2]}")
    return problems
