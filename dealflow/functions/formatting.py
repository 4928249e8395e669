"""Number formatting for readable messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_amount(col: Column | str) -> Column:
    """Comma thousands separators, no decimals, rounding half to even."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c, 0)


def format_percent(col: Column | str, places: int = 1) -> Column:
    """A percentage with a fixed number of decimals, rounding half to even."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.format_number(c, places), ",", "")
