"""Streams that keep figures over each item's current version.

A stream keeps no operator state and reads no clock.  Each micro-batch is reduced to one narrow,
cleaned row per item, the newest it brought, and written to ``versions/batch_id=<n>``; a replayed
batch overwrites its own folder.  Picking the newest version is associative, so readers pick it
again over all batches, whatever order rows landed in.  Compaction folds the batches into one row
per item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from dealflow.functions.dates import parse_date_text
from dealflow.functions.numbers import parse_money
from dealflow.functions.text import clean_label
from dealflow.operators import metrics, quality
from dealflow.operators.cleaning import deal_columns, extract_targets, work_order_columns
from dealflow.operators.versions import VERSION_ORDER, active_only, newest_per_key
from dealflow.schemas import DEAL_MAPPING, DEALS_COLUMNS, ORDER_MAPPING, WORK_ORDERS_COLUMNS
from dealflow.sources.landed import row_ord, stream_landed
from dealflow.streaming.logs import compact_log, read_log
from dealflow.streaming.runner import start

_ITEM = ("item_id",)
_PROFILED = ("dataset", "item_id")
# Alerts compare an item's refreshes, so they keep one row for each.
_REFRESH = ("item_id", "fetched_at")


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return newest_per_key(rows, keys, order=[c for c in VERSION_ORDER if c not in keys])


def _start_version_stream(rows: DataFrame, keys: Sequence[str], output: str, checkpoint: str, **trigger) -> StreamingQuery:
    def write_versions(batch: DataFrame, batch_id: int) -> None:
        _newest(batch, keys).write.mode("overwrite").parquet(f"{output.rstrip('/')}/versions/batch_id={batch_id}")

    return start(rows.writeStream.foreachBatch(write_versions), checkpoint, **trigger)


def _read_versions(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    return _newest(read_log(spark, output, "versions"), keys)


def _compact_versions(spark: SparkSession, output: str, keys: Sequence[str]) -> int | None:
    return compact_log(spark, output, "versions", lambda rows: _newest(rows, keys).select(*rows.columns))


# Monthly revenue ---------------------------------------------------------------


def start_monthly_revenue(
    spark: SparkSession, order_items_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None, **trigger
) -> StreamingQuery:
    """Keep the PO date and billed amount of each work order's newest version."""
    items = stream_landed(spark, order_items_path, "order_items", max_files_per_trigger)
    narrow = extract_targets(items, {c: ORDER_MAPPING[c] for c in ("po_date", "billed_value_excl_gst")})
    rows = narrow.select(
        "item_id",
        *VERSION_ORDER,
        "state",
        parse_date_text("po_date").alias("po_date"),
        parse_money("billed_value_excl_gst").alias("billed_value_excl_gst"),
    )
    return _start_version_stream(rows, _ITEM, output, checkpoint, **trigger)


def read_monthly_revenue(spark: SparkSession, output: str) -> DataFrame:
    """Monthly billed totals of the current active work orders: month_start, month_year, billed."""
    return metrics.monthly_revenue_trend(active_only(_read_versions(spark, output, _ITEM)))


def compact_monthly_revenue(spark: SparkSession, output: str) -> int | None:
    """Fold the stored versions into one row per work order."""
    return _compact_versions(spark, output, _ITEM)


# Missing-value profile ---------------------------------------------------------


def start_missing_profile(
    spark: SparkSession,
    deal_items_path: str,
    order_items_path: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Keep which typed columns are null in the newest version of every deal and work order."""
    parts = []
    for path, name, mapping, typed_columns, dataset in (
        (deal_items_path, "deal_items", DEAL_MAPPING, deal_columns(), "Deals"),
        (order_items_path, "order_items", ORDER_MAPPING, work_order_columns(), "Work Orders"),
    ):
        narrow = extract_targets(stream_landed(spark, path, name, max_files_per_trigger), mapping)
        parts.append(
            narrow.withColumn("row_ord", row_ord()).select(
                F.lit(dataset).alias("dataset"),
                "item_id",
                *VERSION_ORDER,
                "state",
                F.array(*[e.isNull().cast("int") for e in typed_columns.values()]).alias("null_flags"),
            )
        )
    return _start_version_stream(parts[0].unionByName(parts[1]), _PROFILED, output, checkpoint, **trigger)


def read_missing_profile(spark: SparkSession, output: str) -> DataFrame:
    """The missing-value issues of the current tables, as the batch profile gives them."""
    counts = (
        active_only(_read_versions(spark, output, _PROFILED))
        .select("dataset", F.posexplode("null_flags").alias("col_pos", "missing"))
        .groupBy("dataset", "col_pos")
        .agg(F.sum("missing").cast("bigint").alias("nulls"), F.count(F.lit(1)).alias("_rows"))
    )
    names = spark.createDataFrame(
        [("Deals", i, c) for i, c in enumerate(DEALS_COLUMNS)] + [("Work Orders", i, c) for i, c in enumerate(WORK_ORDERS_COLUMNS)],
        "dataset string, col_pos int, column_name string",
    )
    return quality.missing_issues(counts.join(F.broadcast(names), ["dataset", "col_pos"]))


def compact_missing_profile(spark: SparkSession, output: str) -> int | None:
    """Fold the stored versions into one row per item."""
    return _compact_versions(spark, output, _PROFILED)


# Collection alerts -------------------------------------------------------------


def start_collection_alerts(
    spark: SparkSession, order_items_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None, **trigger
) -> StreamingQuery:
    """Keep, for every refresh of a work order, whether it was billed with nothing collected."""
    items = stream_landed(spark, order_items_path, "order_items", max_files_per_trigger)
    narrow = extract_targets(items, {c: ORDER_MAPPING[c] for c in ("billed_value_excl_gst", "collected_amount")})
    billed, collected = parse_money("billed_value_excl_gst"), parse_money("collected_amount")
    rows = narrow.select(
        "item_id",
        *VERSION_ORDER,
        F.coalesce((billed > 0) & (collected == 0), F.lit(False)).alias("unpaid"),
        clean_label("name").alias("deal_code"),
        billed.alias("billed"),
    )
    return _start_version_stream(rows, _REFRESH, output, checkpoint, **trigger)


def read_collection_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Refreshes at which a work order became billed with nothing collected, late rows included."""
    history = Window.partitionBy("item_id").orderBy("fetched_at")
    return (
        _read_versions(spark, output, _REFRESH)
        .withColumn("before", F.coalesce(F.lag("unpaid").over(history), F.lit(False)))
        .where(F.col("unpaid") & ~F.col("before"))
        .select("item_id", "fetched_at", "deal_code", "billed")
    )


def compact_collection_alerts(spark: SparkSession, output: str) -> int | None:
    """Fold the stored versions into one row per work order and refresh."""
    return _compact_versions(spark, output, _REFRESH)
