"""Streaming jobs over a folder of landed tables, run until everything landed is consumed.

Each job streams the landed table files with an available-now trigger, so it
processes all files present and stops; outputs and progress go to a fresh
folder under the session's shared checkpoint folder.  Pointed at a folder
that keeps receiving files and run with a processing-time trigger, the same
streams run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.session import work_folder
from dealflow.sources.landed import table_path
from dealflow.streaming import alerts, changes, ingest
from dealflow.streaming.runner import run_to_end


def _folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = work_folder(spark, purpose)
    return f"{base}/output", f"{base}/checkpoint"


def streaming_page_errors(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _folders(spark, "page-alerts")
    run_to_end(alerts.start_page_alerts(spark, table_path(root, "board_pages"), out, ckpt))
    return alerts.read_page_alerts(spark, out)


def item_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _folders(spark, "item-ingest")
    run_to_end(
        ingest.start_item_ingest(spark, table_path(root, "deal_items"), table_path(root, "order_items"), out, ckpt)
    )
    return ingest.read_current_items(spark, out)


def streaming_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _folders(spark, "monthly-revenue")
    run_to_end(changes.start_monthly_revenue(spark, table_path(root, "order_items"), out, ckpt))
    return changes.read_monthly_revenue(spark, out)


def streaming_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _folders(spark, "missing-profile")
    run_to_end(
        changes.start_missing_profile(spark, table_path(root, "deal_items"), table_path(root, "order_items"), out, ckpt)
    )
    return changes.read_missing_profile(spark, out)


def streaming_collection_alerts(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _folders(spark, "collection-alerts")
    run_to_end(changes.start_collection_alerts(spark, table_path(root, "order_items"), out, ckpt))
    return changes.read_collection_alerts(spark, out)
