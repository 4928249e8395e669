"""Landed board exports as DataFrames.

A board export lands as response pages (``board_pages``), one row per item
per fetched page (``deal_items``, ``order_items``) and a column catalogue
(``board_columns``).  Readers use fixed schemas, so a scan never infers types
and column pruning and filter pushdown reach the Parquet files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealflow.schemas import (
    COLUMN_CATALOGUE_SCHEMA,
    DEALS_BOARD,
    ITEM_SCHEMA,
    PAGE_SCHEMA,
    ROW_ORD_PAGE_FACTOR,
    WORK_ORDERS_BOARD,
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "board_pages": PAGE_SCHEMA,
    "deal_items": ITEM_SCHEMA,
    "order_items": ITEM_SCHEMA,
    "board_columns": COLUMN_CATALOGUE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of a landed table under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def stream_landed(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of files with its fixed schema.

    ``path`` may be a directory that receives new Parquet files or a single
    file; a single file is read through a glob, as file streams watch
    directories.
    """
    source = path
    if os.path.isfile(path):
        source = f"{os.path.dirname(path)}/{{{os.path.basename(path)}}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


@dataclass(frozen=True)
class LandedTables:
    """The four landed tables of one export location."""

    board_pages: DataFrame
    deal_items: DataFrame
    order_items: DataFrame
    board_columns: DataFrame


def load_landed(spark: SparkSession, root: str) -> LandedTables:
    """Lazily read every landed table under ``root``."""
    return LandedTables(
        board_pages=read_landed(spark, root, "board_pages"),
        deal_items=read_landed(spark, root, "deal_items"),
        order_items=read_landed(spark, root, "order_items"),
        board_columns=read_landed(spark, root, "board_columns"),
    )


def row_ord(page_id: str = "page_id", pos: str = "pos"):
    """Stable row order of a landed position: page_id * 1000 + pos."""
    return (F.col(page_id) * F.lit(ROW_ORD_PAGE_FACTOR) + F.col(pos)).cast("bigint")


def board_items_scan(deal_items: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per landed item position of both boards.

    Rows landed twice (identical copies with the same page and position)
    appear once.  ``row_ord`` orders rows as the board returned them.  Every
    version of an item is kept, with its cells unchanged.
    """
    cols = ["item_id", "name", "state", "fetched_at", "updated_at", "column_values"]

    def labelled(items: DataFrame, board: str) -> DataFrame:
        return items.select(F.lit(board).alias("board"), "page_id", "pos", row_ord().alias("row_ord"), *cols)

    both = labelled(deal_items, DEALS_BOARD).unionByName(labelled(order_items, WORK_ORDERS_BOARD))
    return both.dropDuplicates(["board", "page_id", "pos"]).drop("page_id", "pos")


def board_page_errors(board_pages: DataFrame) -> DataFrame:
    """Landed response pages that failed, at most one row per page.

    ``problem`` is 'corrupt' for an unparseable body, else 'errors' when the
    API returned error messages (joined by ', '), else 'no_board' when the
    response held no board.  A missing board is a warning; the rest are errors.
    """
    problem = (
        F.when(F.col("corrupt_record").isNotNull(), F.lit("corrupt"))
        .when(F.coalesce(F.size("error_messages") > 0, F.lit(False)), F.lit("errors"))
        .when(F.col("board_count") == 0, F.lit("no_board"))
    )
    flagged = board_pages.select(
        "page_id", "board", "fetch_id", "fetched_at", "error_messages", problem.alias("problem")
    ).where(F.col("problem").isNotNull())
    return flagged.select(
        "page_id",
        "board",
        "fetch_id",
        "fetched_at",
        "problem",
        F.when(F.col("problem") == "errors", F.array_join("error_messages", ", ")).alias("message"),
        F.when(F.col("problem") == "no_board", F.lit("warning")).otherwise(F.lit("error")).alias("severity"),
    )


def board_columns_scan(board_columns: DataFrame, board: str | None = None) -> DataFrame:
    """Each board's column catalogue, optionally one board only; values unchanged."""
    out = board_columns.select("board", "column_id", "title", "type")
    if board is not None:
        out = out.where(F.col("board") == F.lit(board))
    return out
