"""Comparing a Spark result with an expected result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    """Equal as multisets; floats compared with a small relative tolerance."""
    def key(row):
        return tuple((x is None, str(type(x)), str(x)) for x in row)

    a, e = sorted(actual, key=key), sorted(expected, key=key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y), f"{label}: row {x} != expected {y}"
