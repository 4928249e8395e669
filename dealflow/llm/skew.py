"""Joining rows to a keyed table when one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: This many of the most frequent keys are looked up by broadcast; every other key holds a smaller share than one in as many.
HOT_KEYS = 1000


def attach(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined to ``table``, which has one row per ``key`` (a string column).

    The ``HOT_KEYS`` most frequent keys are looked up in a broadcast of as many table rows.  Their rows
    then take a key of their own that matches nothing, so the shuffled join spreads them evenly.
    """
    values = [c for c in table.columns if c != key]
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    hot_keys = counts.orderBy(F.desc("_n"), key).limit(HOT_KEYS).select(key)
    hot = table.join(F.broadcast(hot_keys), key, "left_semi").select(key, F.struct(*values).alias("_hot"))
    others = [c for c in rows.columns if c != key]
    spread = F.concat(F.lit("~"), F.xxhash64(*others).cast("string"))
    found = rows.join(F.broadcast(hot), key, "left").withColumn(
        "_key", F.when(F.col("_hot").isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(spread)
    )
    cold = table.select(F.col(key).alias("_key"), F.struct(*values).alias("_cold"))
    joined = found.join(cold, "_key", "left").withColumn("_value", F.coalesce("_hot", "_cold"))
    return joined.select(*rows.columns, *[F.col("_value")[c].alias(c) for c in values])
