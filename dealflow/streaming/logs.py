"""Change logs written by streams, and their compaction.

Streams write each micro-batch to ``<output>/<log>/batch_id=<n>``.  A
compaction reduces every batch up to some ``n`` to fewer rows with the same
columns and writes them to ``<output>/compacted_<log>/through=<n>``; Spark
makes the folder visible only when its write commits.  Readers take the
latest compaction and the batches after it, so compaction never changes a
result and may run while the stream runs.  Nothing is deleted; old batches
can be dropped by retention once a compaction covers them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _batches(spark: SparkSession, output: str, log: str) -> DataFrame:
    return spark.read.parquet(f"{output.rstrip('/')}/{log}")


def _latest_compaction(spark: SparkSession, output: str, log: str) -> int | None:
    try:
        row = spark.read.parquet(f"{output.rstrip('/')}/compacted_{log}").agg(F.max("through")).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if row is None else row[0]


def read_log(spark: SparkSession, output: str, log: str, reduce: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """All rows of a log: the latest compaction plus the batches written after it.

    With ``reduce``, which every batch and compaction must have been written with, the rows are reduced
    over all of them.  A log that consists of a single one is reduced already, so its rows aren't shuffled again.
    """
    through = _latest_compaction(spark, output, log)
    batches = _batches(spark, output, log)
    later = batches if through is None else batches.where(F.col("batch_id") > through)
    rows = later.drop("batch_id")
    if through is not None:
        rows = spark.read.parquet(f"{output.rstrip('/')}/compacted_{log}/through={through}").unionByName(rows)
    if reduce is None:
        return rows
    others = later
    if through is None and (found := batches.select("batch_id").first()) is not None:
        others = batches.where(F.col("batch_id") != found.batch_id)
    return rows if others.isEmpty() else reduce(rows)


def compact_log(spark: SparkSession, output: str, log: str, reduce: Callable[[DataFrame], DataFrame]) -> int | None:
    """Reduce the log up to its latest batch into a new compaction; returns the batch it covers."""
    batches = _batches(spark, output, log)
    last = batches.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    previous = _latest_compaction(spark, output, log)
    if previous is not None and previous >= last:
        return previous
    upto = batches.where(F.col("batch_id") <= last)
    if previous is None:
        covered = upto.drop("batch_id")
    else:
        compacted = spark.read.parquet(f"{output.rstrip('/')}/compacted_{log}/through={previous}")
        covered = compacted.unionByName(upto.where(F.col("batch_id") > previous).drop("batch_id"))
    reduce(covered).write.mode("errorifexists").parquet(f"{output.rstrip('/')}/compacted_{log}/through={last}")
    return last
