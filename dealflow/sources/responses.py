"""Board API responses landed as JSON files, one response per page.

Responses land under ``<root>/board=<name>/page=<n>/`` (any file names); the
board and page number come from the folder names.  A file that is not valid
JSON is kept as a corrupt record instead of failing the read.  Only the
first board of a response is used, as each request asks for one board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.schemas import CELLS_TYPE, ROW_ORD_PAGE_FACTOR

ITEM_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("column_values", CELLS_TYPE),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField(
                        "boards",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField(
                                        "items_page",
                                        T.StructType(
                                            [
                                                T.StructField("cursor", T.StringType()),
                                                T.StructField("items", T.ArrayType(ITEM_TYPE)),
                                            ]
                                        ),
                                    ),
                                    T.StructField(
                                        "columns",
                                        T.ArrayType(
                                            T.StructType(
                                                [
                                                    T.StructField("id", T.StringType()),
                                                    T.StructField("title", T.StringType()),
                                                    T.StructField("type", T.StringType()),
                                                ]
                                            )
                                        ),
                                    ),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
        T.StructField("errors", T.ArrayType(T.StructType([T.StructField("message", T.StringType())]))),
        T.StructField("_corrupt_record", T.StringType()),
        T.StructField("board", T.StringType()),
        T.StructField("page", T.LongType()),
    ]
)


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed response file with its board and page from the folder names."""
    return (
        spark.read.schema(RESPONSE_SCHEMA)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(root)
    )


def _first_board():
    return F.get(F.col("data.boards"), 0)


def response_items(responses: DataFrame, board: str | None = None) -> DataFrame:
    """One row per item of each response's first board, in page order.

    ``row_ord = page * 1000 + position`` keeps the order the board returned.
    A response without a board gives no rows.
    """
    rows = responses if board is None else responses.where(F.col("board") == board)
    items = rows.select("board", "page", F.posexplode(_first_board()["items_page"]["items"]).alias("pos", "item"))
    return items.select(
        "board",
        "page",
        "pos",
        (F.col("page") * F.lit(ROW_ORD_PAGE_FACTOR) + F.col("pos")).cast("bigint").alias("row_ord"),
        F.col("item.id").alias("item_id"),
        F.col("item.name").alias("name"),
        F.col("item.state").alias("state"),
        F.col("item.column_values").alias("column_values"),
    )


def response_errors(responses: DataFrame) -> DataFrame:
    """Responses that failed: unparseable ('corrupt'), API errors ('errors', messages joined), or no board.

    A missing board is a warning; the other two are errors.
    """
    corrupt = F.col("_corrupt_record").isNotNull()
    has_errors = F.coalesce(F.size("errors") > 0, F.lit(False))
    no_board = F.coalesce(F.size("data.boards") == 0, F.lit(True))
    problem = F.when(corrupt, F.lit("corrupt")).when(has_errors, F.lit("errors")).when(no_board, F.lit("no_board"))
    flagged = responses.select("board", "page", "errors", problem.alias("problem")).where(F.col("problem").isNotNull())
    return flagged.select(
        "board",
        "page",
        "problem",
        F.when(F.col("problem") == "errors", F.array_join(F.transform("errors", lambda e: e["message"]), ", ")).alias("message"),
        F.when(F.col("problem") == "no_board", F.lit("warning")).otherwise(F.lit("error")).alias("severity"),
    )


def response_columns(responses: DataFrame) -> DataFrame:
    """The column catalogue carried by catalogue responses: board, column_id, title, type."""
    return responses.select("board", F.inline(F.coalesce(_first_board()["columns"], F.array()))).select(
        "board", F.col("id").alias("column_id"), "title", "type"
    )
