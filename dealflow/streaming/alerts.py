"""Streaming alerts for failed response pages."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dealflow.sources.landed import board_page_errors, stream_landed
from dealflow.streaming.runner import start


def start_page_alerts(
    spark: SparkSession, pages_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None, **trigger
) -> StreamingQuery:
    """Alert once per failed page as pages land; the file sink and checkpoint make alerts exactly-once."""
    pages = stream_landed(spark, pages_path, "board_pages", max_files_per_trigger)
    writer = board_page_errors(pages).writeStream.format("parquet").option("path", output).outputMode("append")
    return start(writer, checkpoint, **trigger)


def read_page_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Alerts written so far."""
    return spark.read.parquet(output)
