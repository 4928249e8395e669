"""Date expressions: parsing mixed date text, calendar labels and day counts.

All results are zoneless (``timestamp_ntz`` or ``date``), so nothing depends
on the session time zone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.sqltext import bind_sql, ident, quote, sql_of
from dealflow.functions.text import strip_sql

# Spreadsheet serial numbers count days from this date.
SERIAL_EPOCH = "1899-12-30"
# Serial range that stays within years 1 to 9999.
SERIAL_MIN = -693593
SERIAL_MAX = 2958465

_NUMERIC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?( ?(Z|[+-][0-9]{2}(:?[0-9]{2})?))?$"
# Date and optional time at the start of ISO text; any zone offset after it is dropped.
_ISO_LOCAL = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?)"
# Seconds may have more than four decimals.
_FRACTION = r":[0-9]{2}\.[0-9]{5,}"
# Signed or longer years and the year 0 are no dates.
_NO_YEAR = r"^[+-]|[0-9]{5}|(^|[^0-9])0000([^0-9]|$)"
_DAY_AND_MONTH = r"^[0-9]{1,2}([/-])[0-9]{1,2}\1[0-9]{4}$"

# Written forms tried, in order, after serials, ISO text and numeric
# month/day forms.  Month names are English and matched in any case.
WRITTEN_DATE_FORMATS = (
    "yyyy/M/d",
    "d MMM yyyy",
    "d-MMM-yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
)

MICROS_PER_DAY = 86_400_000_000

MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _on_date_sql(s: str, fmt: str) -> str:
    return f"CAST(try_to_date({s}, {quote(fmt)}) AS TIMESTAMP_NTZ)"


def date_sql(e: str, day_first: bool = False) -> str:
    """SQL parsing mixed date text ``e`` to timestamp_ntz (see :func:`parse_date_text`)."""
    s = "s"
    n = f"try_cast({s} AS DOUBLE)"
    serial = (
        f"CAST(date_add(DATE'{SERIAL_EPOCH}', CASE WHEN {n} > {SERIAL_MIN - 1} AND {n} < {SERIAL_MAX + 1} "
        f"THEN CAST({n} AS INT) END) AS TIMESTAMP_NTZ)"
    )
    iso = f"try_cast(regexp_extract({s}, {quote(_ISO_LOCAL)}, 1) AS TIMESTAMP_NTZ)"
    first, second = ("d/M/yyyy", "M/d/yyyy") if day_first else ("M/d/yyyy", "d/M/yyyy")
    slashed = f"replace({s}, '-', '/')"
    numeric = f"coalesce({_on_date_sql(slashed, first)}, {_on_date_sql(slashed, second)})"
    written = "coalesce(" + ", ".join(_on_date_sql(s, f) for f in WRITTEN_DATE_FORMATS) + ")"
    parsed = (
        f"CASE WHEN {s} RLIKE {quote(_NUMERIC)} THEN {serial} "
        f"WHEN {s} RLIKE {quote(_NO_YEAR)} AND NOT {s} RLIKE {quote(_FRACTION)} THEN NULL "
        f"WHEN {s} RLIKE {quote(_ISO)} THEN {iso} "
        f"WHEN {s} RLIKE {quote(_DAY_AND_MONTH)} THEN {numeric} "
        f"ELSE {written} END"
    )
    return bind_sql(strip_sql(e), s, parsed)


def parse_date_text(col: str, day_first: bool = False) -> Column:
    """Mixed date text to ``timestamp_ntz``; anything unreadable gives null.

    Numeric text is always a spreadsheet serial.  ISO dates keep their time
    and drop any zone offset.  Numeric dates with slashes or dashes read month first (day first when
    ``day_first``), taking the other reading when the first is impossible.
    """
    return F.expr(date_sql(sql_of(col), day_first))


def date_text(col: Column | str, fmt: str) -> Column:
    """A date or zoneless timestamp written by ``fmt``, from its calendar fields alone.

    ``fmt`` may hold ``yyyy``, ``QQQ``, ``MMM``, ``MM``, ``M``, ``dd``, ``d``, ``HH``, ``mm`` and ``ss``; all else but
    letters is copied.  No session time zone enters, so times that a zone skips stay as they are.
    """
    c = _col(col)

    def padded(number: Column, width: int) -> Column:
        return F.lpad(number.cast("string"), width, "0")

    fields = {
        "yyyy": lambda: padded(F.year(c), 4),
        "QQQ": lambda: F.concat(F.lit("Q"), F.quarter(c).cast("string")),
        "MMM": lambda: F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(c)),
        "MM": lambda: padded(F.month(c), 2),
        "M": lambda: F.month(c).cast("string"),
        "dd": lambda: padded(F.dayofmonth(c), 2),
        "d": lambda: F.dayofmonth(c).cast("string"),
        "HH": lambda: padded(F.hour(c), 2),
        "mm": lambda: padded(F.minute(c), 2),
        "ss": lambda: padded(F.second(c), 2),
    }
    parts = []
    for part in re.findall(r"([A-Za-z])(\1*)|([^A-Za-z]+)", fmt):
        field = part[0] + part[1]
        if field and field not in fields:
            raise ValueError(f"unknown date field {field!r} in {fmt!r}")
        parts.append(fields[field]() if field else F.lit(part[2]))
    return F.concat(*parts)


def month_label(col: Column | str) -> Column:
    """English three-letter month and four-digit year, such as 'Mar 2025'."""
    return date_text(col, "MMM yyyy")


def quarter_label(col: Column | str) -> Column:
    """Calendar quarter and year, such as 'Q1 2025'."""
    return date_text(col, "QQQ yyyy")


def epoch_micros_sql(e: str) -> str:
    """SQL for microseconds from 1970-01-01 00:00 to zoneless timestamp ``e``, from its fields alone.

    Built from the calendar date and time of day, so no session time zone
    (and no daylight-saving gap) enters the arithmetic.
    """
    return (
        f"(CAST(datediff(CAST({e} AS DATE), DATE'1970-01-01') AS BIGINT) * {MICROS_PER_DAY}"
        f" + CAST(hour({e}) AS BIGINT) * 3600000000 + CAST(minute({e}) AS BIGINT) * 60000000"
        f" + CAST(CAST(date_format({e}, 'ss.SSSSSS') AS DECIMAL(8,6)) * 1000000 AS BIGINT))"
    )


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless timestamp, independent of the session zone."""
    if isinstance(col, str):
        return F.expr(epoch_micros_sql(ident(col)))
    return _epoch_micros_col(col)


def _epoch_micros_col(c: Column) -> Column:
    days = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.date_format(c, "ss.SSSSSS").cast("decimal(8,6)")
    return (
        days * F.lit(MICROS_PER_DAY)
        + F.hour(c).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(c).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def days_floor(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, floored (signed); null if either is null.

    Both are zoneless timestamps; the elapsed time is their wall-clock
    difference, whatever the session time zone.
    """
    micros = _epoch_micros_col(_col(end)) - _epoch_micros_col(_col(start))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def timestamp_literal(value: str | dt.date | dt.datetime | Column) -> Column:
    """A zoneless timestamp literal that does not shift with the session time zone."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def read_bound(value: str | dt.date | dt.datetime | None) -> str | None:
    """Read a filter bound as zoneless ISO text; None when it cannot be read."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    text = str(value).strip()
    if not text:
        return None
    try:
        parsed = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed.replace(tzinfo=None).isoformat(sep=" ")
