"""Global row numbers and exact quantiles without a single-partition step.

A window without ``partitionBy`` moves every row to one task.  Instead, rows
are range-partitioned and sorted (a distributed sort), each row is tagged
with its partition and position in it, and the tags are checkpointed so every
later read sees the same layout.  Partition sizes, one row per partition,
give each partition's offset; the offsets join back by broadcast, which is
bounded by the number of partitions, never by the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealflow.session import checkpoint_root

_PARTITION_SHIFT = 1 << 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "seq", start: int = 1) -> DataFrame:
    """``df`` with ``name`` = its position in ``order``, counting from ``start``.

    The order should be total (unique keys) for repeatable numbers.
    """
    checkpoint_root(df.sparkSession)
    cols = df.columns
    tagged = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total runs over partition count rows only.
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    local = F.col("_mid") - F.col("_pid").cast("bigint") * F.lit(_PARTITION_SHIFT)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *cols, (F.col("_off") + local + F.lit(start)).cast("bigint").alias(name)
    )


def exact_quantiles(df: DataFrame, col: str, probabilities: Sequence[float]) -> DataFrame:
    """Exact quantiles of the non-null values of ``col``, interpolating linearly between ranks.

    One row per probability: ``p`` and ``value`` (null when there is no value).
    On 1, 2, 3, 4 the 0.75 quantile is 3.25.
    """
    values = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("_v"))
    ranked = number_rows(values, ["_v"], name="_r", start=0)
    total = ranked.agg(F.count(F.lit(1))).scalar()
    with_n = ranked.withColumn("_n", total)
    aggs = [F.max("_n").alias("_n")]
    targets = []
    for i, p in enumerate(probabilities):
        h = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        targets += [F.col("_r") == lo, F.col("_r") == hi]
        aggs += [
            F.max(F.when(F.col("_r") == lo, F.col("_v"))).alias(f"_lo{i}"),
            F.max(F.when(F.col("_r") == hi, F.col("_v"))).alias(f"_hi{i}"),
        ]
    keep = targets[0]
    for t in targets[1:]:
        keep = keep | t
    picked = with_n.where(keep).agg(*aggs).withColumn("_n", total)
    rows = []
    for i, p in enumerate(probabilities):
        h = (F.col("_n") - 1) * F.lit(float(p))
        frac = h - F.floor(h)
        value = F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))
        rows.append(F.struct(F.lit(float(p)).alias("p"), value.alias("value")))
    return picked.select(F.inline(F.array(*rows)))


def approximate_quantiles(df: DataFrame, col: str, probabilities: Sequence[float], sketch_size: int = 4096) -> DataFrame:
    """Quantiles as :func:`exact_quantiles` defines them, from one mergeable sketch; ``p`` and ``value``.

    The values are counted first.  The two neighbouring ranks are then read from the sketch and
    interpolated.  Small inputs fit the sketch whole; for others the rank is off by a few thousandths
    of the count at most.
    """
    values = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    n = values.count()

    def at(rank: int) -> Column:
        return F.kll_sketch_get_quantile_double("sketch", F.lit((rank + 0.5) / n)) if n else F.lit(None).cast("double")

    rows = []
    for p in map(float, probabilities):
        place = max(n - 1, 0) * p
        low, high = at(math.floor(place)), at(math.ceil(place))
        rows.append(F.struct(F.lit(p).alias("p"), (low + (place - math.floor(place)) * (high - low)).alias("value")))
    return values.agg(F.kll_sketch_agg_double("v", sketch_size).alias("sketch")).select(F.inline(F.array(*rows)))
