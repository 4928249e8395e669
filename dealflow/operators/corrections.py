"""Comparing what the boards hold with what cleaning makes of it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.dates import date_text
from dealflow.functions.sqltext import quote
from dealflow.functions.text import strip_whitespace
from dealflow.operators.cleaning import deal_columns, extract_targets, work_order_columns
from dealflow.operators.versions import active_only, newest_per_key
from dealflow.schemas import (
    DATE_COLUMNS,
    DEAL_DATE_COLUMNS,
    DEAL_MAPPING,
    DEAL_MONEY_COLUMNS,
    DEAL_TRIMMED_COLUMNS,
    DEALS_BOARD,
    MONEY_COLUMNS,
    ORDER_DATE_COLUMNS,
    ORDER_MAPPING,
    ORDER_MONEY_COLUMNS,
    ORDER_TRIMMED_COLUMNS,
    WORK_ORDERS_BOARD,
)
from dealflow.sources.landed import row_ord

DEAL_CORRECTED = (*DEAL_DATE_COLUMNS, *DEAL_MONEY_COLUMNS, "closure_probability", *DEAL_TRIMMED_COLUMNS)
ORDER_CORRECTED = (*ORDER_DATE_COLUMNS, *ORDER_MONEY_COLUMNS, *ORDER_TRIMMED_COLUMNS)

_LANDING = ("item_id", "page_id", "pos", "fetched_at", "state", "name")


def _as_cell_text(column: str, value: Column) -> Column:
    """A cleaned value as a board cell would show it."""
    if column in DATE_COLUMNS:
        return date_text(value, "yyyy-MM-dd")
    if column in MONEY_COLUMNS:
        # Fixed scale, so there is always a fraction whose trailing zeros can go.
        return F.regexp_replace(value.cast("string"), r"\.?0+$", "")
    return value


def _corrections(items: DataFrame, board: str, mapping: Mapping[str, str], columns, typed: Mapping[str, Column]) -> DataFrame:
    texts = {
        c: F.expr(f"get(filter(column_values, x -> x.id = {quote(mapping[c])}), 0).text").alias(f"_text_{c}")
        for c in columns
        if c in mapping
    }
    landed = items.select(*_LANDING, "column_values", *texts.values())
    narrow = extract_targets(landed, mapping, keep=(*_LANDING, *[f"_text_{c}" for c in texts]))
    current = active_only(newest_per_key(narrow, ["item_id"])).withColumn("row_ord", row_ord())
    cleaned = current.select(
        "item_id",
        F.col("name").alias("_text_name"),
        *[f"_text_{c}" for c in texts],
        *[typed[c].alias(c) for c in columns],
    )
    rows = [
        F.struct(
            F.lit(mapping.get(c, "name")).alias("column_id"),
            F.col(f"_text_{c}" if c in texts else "_text_name").alias("old_text"),
            _as_cell_text(c, F.col(c)).alias("new_text"),
        )
        for c in columns
    ]
    return (
        cleaned.select("item_id", F.explode(F.array(*rows)).alias("r"))
        .select(F.lit(board).alias("board"), "item_id", "r.*")
        .where((strip_whitespace("old_text") != "") & (F.col("new_text") != F.col("old_text")))
    )


def board_corrections(
    deal_items: DataFrame,
    order_items: DataFrame,
    deal_mapping: Mapping[str, str] = DEAL_MAPPING,
    order_mapping: Mapping[str, str] = ORDER_MAPPING,
) -> DataFrame:
    """Cell texts to write back so that the boards hold the standardized values.

    One row per current item and cleaned column whose text differs from the cleaned value.  Dates are
    written ``yyyy-MM-dd``, money as plain digits.  Blank cells and values that cleaning cannot read give
    no row.  A work order's deal code is its item name, listed under the column id ``name``.
    """
    return _corrections(deal_items, DEALS_BOARD, deal_mapping, DEAL_CORRECTED, deal_columns()).unionByName(
        _corrections(order_items, WORK_ORDERS_BOARD, order_mapping, ORDER_CORRECTED, work_order_columns())
    )


def _cell_usage(items: DataFrame, board: str) -> DataFrame:
    # Only ids and a filled flag per cell reach the shuffle, never the texts.
    narrow = items.select(
        "item_id",
        "fetched_at",
        "page_id",
        "pos",
        "state",
        F.expr(
            "transform(filter(column_values, x -> x.id IS NOT NULL), x -> struct(x.id AS id, coalesce(x.text, '') != '' AS filled))"
        ).alias("cells"),
    )
    ids = active_only(newest_per_key(narrow, ["item_id"])).select("cells", F.expr("transform(cells, x -> x.id)").alias("ids"))
    per_id = F.expr(
        "transform(array_distinct(ids), i -> struct(i AS column_id, cells[array_position(ids, i) - 1].filled AS filled,"
        " size(filter(ids, x -> x = i)) > 1 AS repeated))"
    )
    return (
        ids.select(F.explode(per_id).alias("c"))
        .groupBy("c.column_id")
        .agg(
            F.count(F.lit(1)).alias("items_with_cell"),
            F.count_if("c.filled").alias("items_filled"),
            F.count_if("c.repeated").alias("items_repeated"),
        )
        .select(F.lit(board).alias("board"), "*")
    )


def cell_usage_profile(
    board_columns: DataFrame,
    deal_items: DataFrame,
    order_items: DataFrame,
    deal_mapping: Mapping[str, str] = DEAL_MAPPING,
    order_mapping: Mapping[str, str] = ORDER_MAPPING,
) -> DataFrame:
    """How many current items carry, fill and repeat each cell, beside the catalogue and the mapping.

    Lists every column of the catalogue and every id that a current item carries, so that a mapping can
    be chosen or repaired.  An item counts as filled when its first cell with the id has a text.
    """
    usage = _cell_usage(deal_items, DEALS_BOARD).unionByName(_cell_usage(order_items, WORK_ORDERS_BOARD))
    catalogue = board_columns.select("board", "column_id", "title", F.col("type").alias("catalogue_type")).dropDuplicates(
        ["board", "column_id"]
    )
    target = F.lit(None).cast("string")
    for board, mapping in ((DEALS_BOARD, deal_mapping), (WORK_ORDERS_BOARD, order_mapping)):
        for name, cell_id in mapping.items():
            target = F.when((F.col("board") == board) & (F.col("column_id") == cell_id), F.lit(name)).otherwise(target)
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("items_with_cell", "items_filled", "items_repeated")]
    return catalogue.join(usage, ["board", "column_id"], "full").select(
        "board", "column_id", "title", "catalogue_type", target.alias("target_column"), *counts
    )
