"""Compare a Spark DataFrame with the result of DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("quiz_sheets", "survey_sheets", "export_files")


def duck_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        v = v + 0.0
        return int(v) if v.is_integer() and abs(v) < 2 ** 53 else v
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if v is pd.NaT or v is pd.NA:
        return None
    return v


def _sort_key(row, digits):
    exact = tuple((x is None, str(x)) for x in row if not isinstance(x, float))
    approx = tuple(round(x, digits) for x in row if isinstance(x, float))
    return exact, approx


def normalise(df: pd.DataFrame, digits: int = 4) -> list[tuple]:
    rows = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v, digits) for v in rec))
    return sorted(rows, key=lambda r: _sort_key(r, digits))


def _close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) \
            and not isinstance(x, bool) and not isinstance(y, bool):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def diff(spark_df, folder: str, sql: str, digits: int = 6, limit: int = 5) -> str | None:
    """None if equal; otherwise a short description of the difference."""
    got = spark_df.toPandas()
    want = duck_result(folder, sql)
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    a, b = normalise(got, digits), normalise(want, digits)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    if not bad:
        return None
    return f"{len(bad)} rows differ, e.g. " + "; ".join(f"spark={x} duck={y}" for x, y in bad[:limit])
