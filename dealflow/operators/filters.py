"""Row filters of the pipeline and revenue analyses.

Each filter is a single predicate over the table; combined filters become one
``where``, so Catalyst fuses them and pushes the date bounds to the scan.  A
filter whose value is empty, or whose column the table lacks, keeps every row.
Null cells never match.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.dates import read_bound, timestamp_literal

log = logging.getLogger(__name__)

FILTER_KEYS = ("sector", "status", "probability", "owner", "date_range_start", "date_range_end")


def _search(df: DataFrame, column: str, pattern: str | None) -> Column | None:
    if not pattern or column not in df.columns:
        return None
    return F.lower(F.col(column)).rlike(pattern.lower())


def sector_predicate(df: DataFrame, pattern: str | None) -> Column | None:
    """Unanchored, case-insensitive regular-expression search on ``sector``."""
    return _search(df, "sector", pattern)


def status_predicate(df: DataFrame, pattern: str | None) -> Column | None:
    """The same search on ``deal_status``, or on ``execution_status`` for work orders."""
    column = "deal_status" if "deal_status" in df.columns else "execution_status"
    return _search(df, column, pattern)


def probability_predicate(df: DataFrame, label: str | None) -> Column | None:
    """Case-insensitive equality on ``closure_probability``; no trimming, no synonyms."""
    if not label or "closure_probability" not in df.columns:
        return None
    return F.lower(F.col("closure_probability")) == F.lit(label.lower())


def owner_predicate(df: DataFrame, pattern: str | None) -> Column | None:
    """Unanchored, case-insensitive regular-expression search on ``owner_code``."""
    return _search(df, "owner_code", pattern)


def date_range_predicate(df: DataFrame, start=None, end=None) -> Column | None:
    """Inclusive optional bounds on ``close_date``, or ``po_date`` for work orders.

    A date-only bound means midnight of that day.  A bound that cannot be read
    is ignored with a warning.
    """
    column = "close_date" if "close_date" in df.columns else "po_date"
    if column not in df.columns:
        return None
    preds = []
    for name, raw, op in (("start", start, "ge"), ("end", end, "le")):
        if raw is None or (isinstance(raw, str) and not raw.strip()):
            continue
        bound = read_bound(raw)
        if bound is None:
            log.warning("ignoring unreadable %s date bound %r", name, raw)
            continue
        lit = timestamp_literal(bound)
        preds.append(F.col(column) >= lit if op == "ge" else F.col(column) <= lit)
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def _keep(df: DataFrame, pred: Column | None) -> DataFrame:
    return df if pred is None else df.where(pred)


def filter_sector(df: DataFrame, pattern: str | None) -> DataFrame:
    """Rows whose sector contains a match of ``pattern``, ignoring case."""
    return _keep(df, sector_predicate(df, pattern))


def filter_status(df: DataFrame, pattern: str | None) -> DataFrame:
    """Rows whose status contains a match of ``pattern``, ignoring case."""
    return _keep(df, status_predicate(df, pattern))


def filter_probability(df: DataFrame, label: str | None) -> DataFrame:
    """Rows whose closure probability equals ``label``, ignoring case only."""
    return _keep(df, probability_predicate(df, label))


def filter_owner(df: DataFrame, pattern: str | None) -> DataFrame:
    """Rows whose owner code contains a match of ``pattern``, ignoring case."""
    return _keep(df, owner_predicate(df, pattern))


def filter_date_range(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose close date (PO date for work orders) lies within the given bounds."""
    return _keep(df, date_range_predicate(df, start, end))


def filters_predicate(df: DataFrame, filters: Mapping[str, str] | None) -> Column | None:
    """AND of every filter given in ``filters``; unknown keys and empty values are ignored."""
    filters = dict(filters or {})
    preds = [
        sector_predicate(df, filters.get("sector")),
        status_predicate(df, filters.get("status")),
        probability_predicate(df, filters.get("probability")),
        owner_predicate(df, filters.get("owner")),
        date_range_predicate(df, filters.get("date_range_start"), filters.get("date_range_end")),
    ]
    preds = [p for p in preds if p is not None]
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def apply_filters(df: DataFrame, filters: Mapping[str, str] | None = None) -> DataFrame:
    """Rows kept by every given filter (sector, status, probability, owner, date range)."""
    return _keep(df, filters_predicate(df, filters))
