"""Board API responses saved as a table, one response body per row.

A body is usable when it is one complete JSON object without a top-level
``errors`` key whose data holds at least one board.  Usable responses give
their items; every other response is set aside with its problem, so a failed
request never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.functions.json_text import is_json_object_sql
from dealflow.schemas import CELLS_TYPE

SAVED_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("board", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

ITEMS_BODY = T.StructType().add(
    "data",
    T.StructType().add(
        "boards",
        T.ArrayType(
            T.StructType().add(
                "items_page",
                T.StructType().add(
                    "items",
                    T.ArrayType(
                        T.StructType()
                        .add("id", T.StringType())
                        .add("name", T.StringType())
                        .add("column_values", CELLS_TYPE)
                    ),
                ),
            )
        ),
    ),
)


def _problem(body: str) -> Column:
    boards = F.from_json(F.col(body), "data struct<boards: array<string>>")["data"]["boards"]
    return (
        F.when(F.expr(f"{body} IS NULL OR NOT {is_json_object_sql(body)}"), F.lit("corrupt"))
        .when(F.array_contains(F.json_object_keys(F.col(body)), "errors"), F.lit("errors"))
        .when(F.coalesce(F.size(boards), F.lit(0)) < 1, F.lit("no_board"))
    )


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Responses without usable items: response_id and problem ('corrupt', 'errors' or 'no_board')."""
    return responses.select("response_id", _problem("body").alias("problem")).where(F.col("problem").isNotNull())


def saved_response_items(responses: DataFrame) -> DataFrame:
    """One row per item of each usable response's first board, with its place in the list and its cells.

    A response saved twice gives its items twice.  Missing keys give null.
    """
    usable = responses.where(_problem("body").isNull())
    items = F.get(F.from_json("body", ITEMS_BODY)["data"]["boards"], F.lit(0))["items_page"]["items"]
    return usable.select("response_id", "board", "fetched_at", F.posexplode(items).alias("pos", "item")).select(
        "response_id",
        "pos",
        "board",
        "fetched_at",
        F.col("item.id").alias("item_id"),
        F.col("item.name").alias("name"),
        F.col("item.column_values").alias("column_values"),
    )


def as_landed_items(items: DataFrame, board: str) -> DataFrame:
    """One board's response items in the form of landed item rows, so that cleaning can take them.

    The response stands for the page.  Responses list active items only and give no change time.
    """
    return items.where(F.col("board") == board).select(
        "item_id",
        F.col("response_id").alias("page_id"),
        "pos",
        "fetched_at",
        "name",
        F.lit("active").alias("state"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        "column_values",
    )
