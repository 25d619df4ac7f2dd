"""Multiset comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return None
        if f.is_integer() and abs(f) < 2**53:
            return int(f)
        return f
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return (ts.tz_convert(None) if ts.tzinfo else ts).isoformat()
    if isinstance(v, dt.date):
        # DuckDB hands dates to pandas as timestamps at midnight.
        return pd.Timestamp(v).isoformat()
    return v


def _key(row):
    return tuple(
        (0, "") if x is None else (1, round(x, 3)) if isinstance(x, float) else (1, repr(x)) for x in row
    )


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def normalised_rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9) -> None:
    """Equal as multisets; floats compared with a relative tolerance."""
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (
        list(spark_pdf.columns),
        list(duck_pdf.columns),
    )
    a, b = normalised_rows(spark_pdf), normalised_rows(duck_pdf)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs duckdb {bad[0][1]}"
