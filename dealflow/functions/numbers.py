"""Money parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.sqltext import bind_sql, quote, sql_of
from dealflow.functions.text import strip_sql

# A plain number: optional sign, digits with optional point and fraction,
# optional exponent.  Separators, currency marks, NaN and infinities fail.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def money_sql(e: str) -> str:
    """SQL parsing text ``e`` as decimal(18,4); null when not a plain number."""
    return bind_sql(strip_sql(e), "s", f"CASE WHEN s RLIKE {quote(PLAIN_NUMBER)} THEN try_cast(s AS DECIMAL(18,4)) END")


def parse_money(col: str) -> Column:
    """Text to decimal(18,4), rounded half away from zero; null when not a plain number.

    Magnitudes that do not fit decimal(18,4) (1e14 and above) become null.
    """
    return F.expr(money_sql(sql_of(col)))
