"""Picking the current version of each landed item.

Items are fetched again on every refresh, so one item has many landed rows.
The current version of an item is its row with the latest ``fetched_at``,
ties going to the larger ``page_id`` and then the larger ``pos``.  The choice
is a plain hash aggregate on the item key: Spark combines map-side before the
shuffle, so a key with very many versions never lands whole in one task, and
repeated or late landings cannot change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.dates import timestamp_literal

VERSION_ORDER = ("fetched_at", "page_id", "pos")


def newest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = VERSION_ORDER,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """The row with the greatest ``order`` tuple per ``keys``, all columns kept.

    ``extra_aggs`` are further aggregates over all rows of the key, such as a
    version count; they are appended after the row's own columns.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys and c not in order]
    newest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_newest")
    agg = df.groupBy(*keys).agg(newest, *extra_aggs)
    extra_names = [c for c in agg.columns if c not in keys and c != "_newest"]
    return agg.select(
        *keys,
        *[F.col("_newest")[c].alias(c) for c in list(order) + payload],
        *extra_names,
    )


def landed_up_to(items: DataFrame, as_of=None) -> DataFrame:
    """Landed rows fetched at or before ``as_of`` (all rows when None)."""
    if as_of is None:
        return items
    return items.where(F.col("fetched_at") <= timestamp_literal(as_of))


def active_only(df: DataFrame) -> DataFrame:
    """Drop items whose current version is archived or deleted."""
    return df.where(F.col("state") == F.lit("active"))
