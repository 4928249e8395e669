"""Publishing sets of tables so readers never see a half-written load.

Every load writes its tables to fresh folders ``<dest>/<table>/load=<id>``
and only then appends one commit record per table to ``<dest>/_loads``.
Spark makes an append visible only when its job commits, so a run that stops
part way leaves the previous load current, and the next run simply writes a
new one.  Readers resolve the latest committed load of a table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.functions.dates import timestamp_literal

LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_seq", T.LongType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("last_updated", T.TimestampNTZType()),
        T.StructField("listed", T.BooleanType()),
    ]
)


def _log_path(dest: str) -> str:
    return f"{dest.rstrip('/')}/_loads"


def load_path(dest: str, table: str, load_id: str) -> str:
    return f"{dest.rstrip('/')}/{table}/load={load_id}"


def load_log(spark: SparkSession, dest: str) -> DataFrame | None:
    """All commit records of ``dest``, or None when nothing was committed yet."""
    try:
        log = spark.read.schema(LOG_SCHEMA).json(_log_path(dest))
        log.limit(1).collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log


def latest_load(spark: SparkSession, dest: str, table: str) -> str | None:
    """Load id of the latest committed version of ``table``."""
    log = load_log(spark, dest)
    if log is None:
        return None
    row = log.where(F.col("table_name") == table).orderBy(F.desc("load_seq")).select("load_id").first()
    return None if row is None else row[0]


def read_table(spark: SparkSession, dest: str, table: str) -> DataFrame:
    """The latest committed version of ``table`` under ``dest``."""
    load_id = latest_load(spark, dest, table)
    if load_id is None:
        raise FileNotFoundError(f"no committed load of {table!r} under {dest}")
    return spark.read.parquet(load_path(dest, table, load_id))


def publish(
    spark: SparkSession,
    dest: str,
    tables: Mapping[str, DataFrame],
    as_of,
    listed: tuple[str, ...] | None = None,
) -> DataFrame:
    """Write ``tables`` as one new load of ``dest`` and commit it.

    Returns one row per listed table: table_name, row_count (rows written)
    and last_updated (``as_of``).  Tables not listed are written and
    committed too but left out of the returned rows, and their size is not
    counted.
    """
    listed = tuple(tables) if listed is None else listed
    log = load_log(spark, dest)
    prev = 0 if log is None else (log.agg(F.max("load_seq")).first()[0] or 0)
    load_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    counts: dict[str, int | None] = {}
    for name, df in tables.items():
        path = load_path(dest, name, load_id)
        df.write.mode("errorifexists").parquet(path)
        # Only the listed tables report their size; counting reads file metadata.
        counts[name] = spark.read.parquet(path).count() if name in listed else None
    stamp = spark.range(1).select(timestamp_literal(as_of).alias("t")).first()[0]
    records = [(prev + 1, load_id, name, counts[name], stamp, name in listed) for name in tables]
    spark.createDataFrame(records, LOG_SCHEMA).coalesce(1).write.mode("append").json(_log_path(dest))
    return spark.createDataFrame(
        [(name, counts[name], stamp) for name in tables if name in listed],
        "table_name string, row_count bigint, last_updated timestamp_ntz",
    )
