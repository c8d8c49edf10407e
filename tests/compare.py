"""Comparing a Spark result with a reference result as unordered bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, (decimal.Decimal, float, np.floating)):
        return round(float(value), 6)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    return sorted(
        (tuple(_norm(v) for v in row) for row in frame[list(columns)].itertuples(index=False, name=None)),
        key=repr,
    )


def diff(actual: pd.DataFrame, expected: pd.DataFrame, limit: int = 5) -> str:
    """Empty string when equal as bags of rows; otherwise a short description."""
    if list(actual.columns) != list(expected.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    a = rows_of(actual, actual.columns)
    e = rows_of(expected, actual.columns)
    if a == e:
        return ""
    from collections import Counter

    ca, ce = Counter(a), Counter(e)
    only_a = list((ca - ce).elements())[:limit]
    only_e = list((ce - ca).elements())[:limit]
    return f"{len(a)} vs {len(e)} rows; only actual: {only_a}; only expected: {only_e}"
