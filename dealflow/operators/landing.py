"""Checks of the landed pages themselves: cursor chains and item counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.schemas import DEALS_BOARD, WORK_ORDERS_BOARD
from dealflow.session import checkpoint_root


def page_failed():
    """A page failed when it is corrupt, carries API errors or holds no board."""
    return (
        F.col("corrupt_record").isNotNull()
        | F.coalesce(F.size("error_messages") > 0, F.lit(False))
        | F.coalesce(F.col("board_count") == 0, F.lit(False))
    )


def _next_pages(pages: DataFrame) -> DataFrame:
    """Each page's successor: the run's page requested with its next cursor (smallest id)."""
    p = pages.select("fetch_id", "page_id", "next_cursor").where(F.col("next_cursor").isNotNull())
    q = (
        pages.where(F.col("request_cursor").isNotNull())
        .groupBy("fetch_id", F.col("request_cursor").alias("next_cursor"))
        .agg(F.min("page_id").alias("succ"))
    )
    succ = p.join(q, on=["fetch_id", "next_cursor"]).groupBy("page_id").agg(F.min("succ").alias("succ"))
    return pages.select("page_id").join(succ, "page_id", "left")


def fetch_run_completeness(board_pages: DataFrame) -> DataFrame:
    """For every fetch run, follow page cursors from its first page and tell whether it landed whole.

    The chain is followed by pointer doubling: jump tables for 1, 2, 4, ...
    pages are built with self-joins, and the reached set grows from the start
    page through them, so the number of distributed steps is logarithmic in
    the longest run rather than linear.  Each step is checkpointed to keep
    plans small.
    """
    checkpoint_root(board_pages.sparkSession)
    pages = board_pages.select(
        "page_id",
        "fetch_id",
        "board",
        "request_cursor",
        "next_cursor",
        "item_count",
        page_failed().alias("failed"),
    )
    runs = pages.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("pages_landed"), F.min("board").alias("board"))
    longest = runs.agg(F.max("pages_landed")).first()[0] or 0
    levels = max(1, math.ceil(math.log2(longest + 1)))

    jumps = [_next_pages(pages).withColumnRenamed("succ", "to").checkpoint()]
    for _ in range(1, levels):
        j = jumps[-1]
        nxt = (
            j.alias("a")
            .join(j.alias("b"), F.col("a.to") == F.col("b.page_id"), "left")
            .select(F.col("a.page_id").alias("page_id"), F.col("b.to").alias("to"))
        )
        jumps.append(nxt.checkpoint())

    starts = (
        pages.where(F.col("request_cursor").isNull())
        .groupBy("fetch_id")
        .agg(F.min("page_id").alias("page_id"))
    )
    reached = starts.select("page_id").checkpoint()
    for j in reversed(jumps):
        step = reached.join(j, "page_id").where(F.col("to").isNotNull()).select(F.col("to").alias("page_id"))
        reached = reached.unionByName(step).distinct().checkpoint()

    succ = _next_pages(pages)
    walked = (
        reached.join(pages, "page_id")
        .join(succ, "page_id", "left")
        .groupBy("fetch_id")
        .agg(
            F.count(F.lit(1)).alias("pages_reached"),
            F.coalesce(F.sum("item_count"), F.lit(0)).cast("bigint").alias("items_reached"),
            F.max(F.col("succ").isNull() & F.col("next_cursor").isNull()).alias("chain_ends"),
            F.max("failed").alias("failed"),
        )
    )
    out = runs.join(walked, "fetch_id", "left").select(
        "fetch_id",
        "board",
        "pages_landed",
        F.coalesce("pages_reached", F.lit(0)).cast("bigint").alias("pages_reached"),
        F.coalesce("items_reached", F.lit(0)).cast("bigint").alias("items_reached"),
        F.coalesce("chain_ends", F.lit(False)).alias("chain_ends"),
        F.coalesce("failed", F.lit(False)).alias("failed"),
    )
    return out.withColumn(
        "complete",
        F.col("chain_ends") & ~F.col("failed") & (F.col("pages_reached") == F.col("pages_landed")),
    )


def landing_reconciliation(board_pages: DataFrame, deal_items: DataFrame, order_items: DataFrame) -> DataFrame:
    """Pages whose landed item positions disagree with the count their response reported.

    'short' and 'excess' compare distinct landed positions with
    ``item_count``; 'no_page' marks item rows whose page was never landed.
    Pages without data (null ``item_count``) are not checked.
    """
    landed = (
        deal_items.select("page_id", "pos", F.lit(DEALS_BOARD).alias("item_board"))
        .unionByName(order_items.select("page_id", "pos", F.lit(WORK_ORDERS_BOARD).alias("item_board")))
        .dropDuplicates(["page_id", "pos"])
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("positions_landed"), F.min("item_board").alias("item_board"))
    )
    pages = board_pages.select("page_id", "board", "fetch_id", "item_count", F.lit(True).alias("_known"))
    joined = pages.join(landed, "page_id", "full_outer")
    positions = F.coalesce(F.col("positions_landed"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_known").isNull(), F.lit("no_page"))
        .when(F.col("item_count").isNull(), F.lit(None))
        .when(positions < F.col("item_count"), F.lit("short"))
        .when(positions > F.col("item_count"), F.lit("excess"))
    )
    return joined.select(
        "page_id",
        F.coalesce(F.col("board"), F.col("item_board")).alias("board"),
        "fetch_id",
        "item_count",
        positions.alias("positions_landed"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())


def incomplete_landing(reconciliation: DataFrame) -> dict[str, int]:
    """Number of pages that are short or whose items lack their page, by status."""
    bad = reconciliation.where(F.col("status").isin("short", "no_page")).groupBy("status").count()
    return {r["status"]: r["count"] for r in bad.collect()}


def require_complete_landing(reconciliation: DataFrame) -> None:
    """Fail when any page is short or any item row lacks its page; ``reconciliation`` lists them all."""
    if bad := incomplete_landing(reconciliation):
        listed = ", ".join(f"{n} pages {status}" for status, n in sorted(bad.items()))
        raise ValueError(f"landing incomplete: {listed}; the reconciliation table lists them")
