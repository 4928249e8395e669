"""Streaming merge of landed item versions into a current-items table.

Both item tables are read as file streams.  Each micro-batch writes the newest
version it brought of every (board, item_id), and the item's fetch times, to
``changes/batch_id=<n>``; a replayed batch overwrites its own folder, so
nothing is applied twice.  The merge is associative, so the stream keeps no
operator state: the current table is the newest change per key over all
batches, with archived and deleted items left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealflow.operators.versions import active_only, newest_per_key
from dealflow.sources.landed import stream_landed
from dealflow.streaming.logs import compact_log, read_log
from dealflow.streaming.runner import start

_KEYS = ["board", "item_id"]


def _merge(changes: DataFrame) -> DataFrame:
    """Newest change per item with the fetch times of all its changes, one per refresh."""
    times = F.array_distinct(F.flatten(F.collect_list("own_times"))).alias("fetch_times")
    merged = newest_per_key(changes.withColumnRenamed("fetch_times", "own_times"), _KEYS, extra_aggs=[times])
    return merged.select(*changes.columns)


def start_item_ingest(
    spark: SparkSession,
    deal_items_path: str,
    order_items_path: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Start the streaming current-items merge of both boards."""
    deals = stream_landed(spark, deal_items_path, "deal_items", max_files_per_trigger).withColumn("board", F.lit("deals"))
    orders = stream_landed(spark, order_items_path, "order_items", max_files_per_trigger).withColumn(
        "board", F.lit("work_orders")
    )
    rows = deals.unionByName(orders).withColumn("fetch_times", F.array("fetched_at"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        _merge(batch).write.mode("overwrite").parquet(f"{output.rstrip('/')}/changes/batch_id={batch_id}")

    return start(rows.writeStream.foreachBatch(write_changes), checkpoint, **trigger)


def read_current_items(spark: SparkSession, output: str) -> DataFrame:
    """The current-items table kept by the stream: newest change per item, active items only."""
    return active_only(read_log(spark, output, "changes", _merge)).select(
        *_KEYS, "name", "fetched_at", "updated_at", F.size("fetch_times").cast("bigint").alias("versions"), "column_values"
    )


def compact_current_items(spark: SparkSession, output: str) -> int | None:
    """Fold the change log into the newest change per item (archived and deleted items kept)."""
    return compact_log(spark, output, "changes", _merge)
