"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["set_log", "stored_sets", "workout_pages", "workout_totals"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, dict)) or hasattr(v, "__len__") and not isinstance(v, (str, bytes)):
        return repr(v)
    if pd.isna(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def mismatches(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9,
               columns=None) -> list:
    """Rows that differ between the two results, compared as multisets."""
    got = spark_df.toPandas()
    columns = list(columns or got.columns)
    assert list(got.columns) == list(spark_df.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"oracle lacks columns {missing}"
    a = sorted(_rows(got, columns), key=_sort_key)
    b = sorted(_rows(expected, columns), key=_sort_key)
    if len(a) != len(b):
        return [("row count", len(a), len(b))]
    bad = []
    for x, y in zip(a, b):
        if not all(_close(u, v, rel, abs_) for u, v in zip(x, y)):
            bad.append((x, y))
    return bad
