"""Cleaning landed items into the typed deals and work-orders tables.

The pipeline for one board is: narrow every landed row to the raw text of the
mapped cells (a map-side projection, so long notes and unmapped cells never
reach a shuffle), keep each item's current version, drop archived and deleted
items, then type the values: dates, money, trimmed labels and probability
labels.  No row is dropped by cleaning itself; unreadable values become null
and are listed by :func:`cleaning_rejects`.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.cells import cell_ids, cell_value, cell_values
from dealflow.functions.dates import date_text, days_floor, month_label, parse_date_text, quarter_label, timestamp_literal
from dealflow.functions.numbers import parse_money
from dealflow.functions.text import clean_label, standardize_probability_label, strip_whitespace
from dealflow.operators.versions import active_only, landed_up_to, newest_per_key
from dealflow.schemas import (
    DATE_COLUMNS,
    DEAL_DATE_COLUMNS,
    DEAL_MAPPING,
    DEAL_MONEY_COLUMNS,
    DEAL_TRIMMED_COLUMNS,
    DEALS_BOARD,
    DEALS_COLUMNS,
    MONEY_COLUMNS,
    ORDER_DATE_COLUMNS,
    ORDER_MAPPING,
    ORDER_MONEY_COLUMNS,
    ORDER_TRIMMED_COLUMNS,
    WORK_ORDERS_BOARD,
    WORK_ORDERS_COLUMNS,
)
from dealflow.sources.landed import row_ord

_LANDING_COLS = ("item_id", "page_id", "pos", "fetched_at", "state", "name")


def extract_targets(items: DataFrame, mapping: Mapping[str, str], keep: tuple[str, ...] = _LANDING_COLS) -> DataFrame:
    """Landed item rows narrowed to ``keep`` plus one raw text column per mapped target.

    Each target takes the value of the first cell whose id equals its cell id
    (see :func:`dealflow.functions.cells.cell_values`); nothing is trimmed or recased.
    """
    read = items.select(*keep, cell_values("column_values").alias("_values"), cell_ids("column_values").alias("_ids"))
    return read.select(*keep, *[cell_value("_values", "_ids", cell_id).alias(target) for target, cell_id in mapping.items()])


def extract_cells(
    deal_items: DataFrame,
    order_items: DataFrame,
    deal_mapping: Mapping[str, str] = DEAL_MAPPING,
    order_mapping: Mapping[str, str] = ORDER_MAPPING,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """One row per landed item position and mapped target: board, row_ord, target_column, value.

    Each board uses its own mapping, limited to ``columns`` when given.  Rows landed twice appear
    once; their cells are narrowed to the mapped values before the shuffle that finds them.
    """
    parts = []
    for board, items, mapping in ((DEALS_BOARD, deal_items, deal_mapping), (WORK_ORDERS_BOARD, order_items, order_mapping)):
        wanted = {t: c for t, c in mapping.items() if columns is None or t in columns}
        if wanted:
            wide = extract_targets(items, wanted, keep=("page_id", "pos")).dropDuplicates(["page_id", "pos"])
            narrow = wide.select(F.lit(board).alias("board"), row_ord().alias("row_ord"), *wanted)
            parts.append(narrow.unpivot(["board", "row_ord"], list(wanted), "target_column", "value"))
    return reduce(DataFrame.unionByName, parts)


def normalize_dates(cells: DataFrame, day_first: bool = False, columns=DATE_COLUMNS) -> DataFrame:
    """Extracted date values with ``parsed``, a zoneless timestamp or null."""
    return cells.where(F.col("target_column").isin(*columns)).withColumn(
        "parsed", parse_date_text("value", day_first=day_first)
    )


def coerce_numbers(cells: DataFrame, columns=MONEY_COLUMNS) -> DataFrame:
    """Extracted money values with ``number``, a decimal(18,4) or null."""
    return cells.where(F.col("target_column").isin(*columns)).withColumn("number", parse_money("value"))


def clean_text(cells: DataFrame) -> DataFrame:
    """Extracted label values with ``cleaned``: trimmed, null or '' as null, case kept."""
    return cells.withColumn("cleaned", clean_label("value"))


def standardize_probability(cells: DataFrame) -> DataFrame:
    """Closure-probability values with ``probability`` in High, Medium, Low or Unknown."""
    return cells.select("row_ord", "value", standardize_probability_label("value").alias("probability"))


def current_raw_items(items: DataFrame, mapping: Mapping[str, str], as_of=None) -> DataFrame:
    """Current active version of each item, narrowed to its raw mapped values.

    Only rows fetched at or before ``as_of`` count when it is given.
    """
    narrow = extract_targets(landed_up_to(items, as_of), mapping)
    current = active_only(newest_per_key(narrow, ["item_id"]))
    return current.withColumn("row_ord", row_ord())


def deal_columns(day_first: bool = False) -> dict[str, Column]:
    """Typed deals columns as expressions over a row of raw mapped values."""
    typed: dict[str, Column] = {
        "row_ord": F.col("row_ord"),
        "item_id": F.col("item_id"),
        "deal_code": F.col("name"),
        "deal_status": F.col("deal_status"),
        "closure_probability": standardize_probability_label("closure_probability"),
        "deal_stage": F.col("deal_stage"),
    }
    for c in DEAL_DATE_COLUMNS:
        typed[c] = parse_date_text(c, day_first=day_first)
    for c in DEAL_MONEY_COLUMNS:
        typed[c] = parse_money(c)
    for c in DEAL_TRIMMED_COLUMNS:
        typed[c] = clean_label(c)
    return {c: typed[c] for c in DEALS_COLUMNS}


def work_order_columns(day_first: bool = False) -> dict[str, Column]:
    """Typed work-orders columns as expressions over a row of raw mapped values."""
    typed: dict[str, Column] = {c: F.col(c) for c in WORK_ORDERS_COLUMNS if c != "deal_code"}
    typed["deal_code"] = clean_label("name")
    for c in ORDER_DATE_COLUMNS:
        typed[c] = parse_date_text(c, day_first=day_first)
    for c in ORDER_MONEY_COLUMNS:
        typed[c] = parse_money(c)
    for c in ORDER_TRIMMED_COLUMNS:
        if c != "deal_code":
            typed[c] = clean_label(c)
    return {c: typed[c] for c in WORK_ORDERS_COLUMNS}


def type_deals(raw: DataFrame, day_first: bool = False) -> DataFrame:
    """Type raw deal values into the deals table columns."""
    return raw.select(*[e.alias(c) for c, e in deal_columns(day_first).items()])


def type_work_orders(raw: DataFrame, day_first: bool = False) -> DataFrame:
    """Type raw work-order values into the work-orders table columns."""
    return raw.select(*[e.alias(c) for c, e in work_order_columns(day_first).items()])


def normalize_deals(
    deal_items: DataFrame, mapping: Mapping[str, str] = DEAL_MAPPING, as_of=None, day_first: bool = False
) -> DataFrame:
    """The typed deals table: one row per current active deal item.

    ``as_of`` rebuilds the table as it stood at a past moment from the rows
    fetched up to then; ``day_first`` reads slashed dates day first.
    Duplicate deal codes are kept.
    """
    return type_deals(current_raw_items(deal_items, mapping, as_of), day_first)


def normalize_work_orders(
    order_items: DataFrame, mapping: Mapping[str, str] = ORDER_MAPPING, as_of=None, day_first: bool = False
) -> DataFrame:
    """The typed work-orders table: one row per current active work-order item.

    The deal code is the item name, trimmed; case is kept, so a lower-cased
    code stays different from its deal.
    """
    return type_work_orders(current_raw_items(order_items, mapping, as_of), day_first)


def add_calendar_labels(df: DataFrame, col: str = "close_date", fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Add ``date_text`` (``col`` written by ``fmt``, see :func:`dealflow.functions.dates.date_text`), ``month_year`` and ``quarter``.

    A null date gives '', 'Unknown' and 'Unknown'.
    """
    return df.withColumns(
        {
            "date_text": F.coalesce(date_text(col, fmt), F.lit("")),
            "month_year": F.coalesce(month_label(col), F.lit("Unknown")),
            "quarter": F.coalesce(quarter_label(col), F.lit("Unknown")),
        }
    )


def add_aging(
    df: DataFrame,
    as_of,
    start: str = "created_date",
    end: str = "close_date",
    due: str = "tentative_close_date",
) -> DataFrame:
    """Add ``days_between`` (absolute floored day gap) and ``is_overdue`` (due strictly before ``as_of``)."""
    as_of_ts = timestamp_literal(as_of)
    return df.withColumns(
        {
            "days_between": F.abs(days_floor(start, end)),
            "is_overdue": F.coalesce(F.col(due) < as_of_ts, F.lit(False)),
        }
    )


def _rejects(raw: DataFrame, board: str, dates, money, day_first: bool) -> DataFrame:
    checks = []
    for c in list(dates) + list(money):
        cleaned = parse_date_text(c, day_first=day_first) if c in dates else parse_money(c)
        rejected = F.col(c).isNotNull() & (strip_whitespace(c) != "") & cleaned.isNull()
        checks.append(F.when(rejected, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))))
    return (
        raw.select("item_id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("r"))
        .select(F.lit(board).alias("board"), "item_id", "r.column_name", "r.raw_value")
    )


def rejects_of_current(
    deal_raw: DataFrame, order_raw: DataFrame, day_first: bool = False
) -> DataFrame:
    """Rejected date and money values of current raw items (see :func:`current_raw_items`)."""
    deals = _rejects(deal_raw, DEALS_BOARD, DEAL_DATE_COLUMNS, DEAL_MONEY_COLUMNS, day_first)
    orders = _rejects(order_raw, WORK_ORDERS_BOARD, ORDER_DATE_COLUMNS, ORDER_MONEY_COLUMNS, day_first)
    return deals.unionByName(orders)


def cleaning_rejects(
    deal_items: DataFrame,
    order_items: DataFrame,
    deal_mapping: Mapping[str, str] = DEAL_MAPPING,
    order_mapping: Mapping[str, str] = ORDER_MAPPING,
    day_first: bool = False,
) -> DataFrame:
    """Date and money values that cleaning turns into null although the board had text.

    Covers the current items of both boards; empty or missing cells are never
    listed, and neither are values that parse.
    """
    return rejects_of_current(
        current_raw_items(deal_items, deal_mapping), current_raw_items(order_items, order_mapping), day_first
    )
