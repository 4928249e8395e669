"""Rolling work orders up per deal code and attaching them to deals.

The rollup is a hash aggregate on ``deal_code`` with map-side combining, so a
deal code that carries a large share of all work orders is reduced on every
partition before the shuffle.  The join is a left equi-join on the deal code
against a table with one row per code; Spark and adaptive execution choose
the strategy from measured sizes (a broadcast only when the rollup is small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.text import strip_whitespace
from dealflow.schemas import DEALS_COLUMNS, ORDER_MONEY_COLUMNS, WORK_ORDERS_COLUMNS

# Join keys that the rows of one deal code are spread over when work orders meet deals row by row.
CODE_SLICES = 16

ROLLUP_COLUMNS = ("deal_code",) + tuple(c for c in WORK_ORDERS_COLUMNS if c not in ("row_ord", "deal_code"))


def sum0(col: str):
    """Sum that is 0 rather than null when every value is null."""
    return F.coalesce(F.sum(col), F.lit(0))


def first_non_null(col: str, order: str = "row_ord"):
    """Value of ``col`` from the row with the smallest ``order`` among rows where it is not null."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order)))


def rollup_work_orders(work_orders: DataFrame) -> DataFrame:
    """One row per non-null deal code: money summed, other columns their first non-null value.

    Sums ignore nulls and are 0 for a code without values; they are exact
    decimal sums returned as doubles.  Each other column takes its own first
    non-null value in row order, so a result row may mix source rows.
    """
    others = [c for c in ROLLUP_COLUMNS if c != "deal_code" and c not in ORDER_MONEY_COLUMNS]
    aggs = {c: sum0(c).cast("double") for c in ORDER_MONEY_COLUMNS}
    aggs.update({c: first_non_null(c) for c in others})
    rolled = (
        work_orders.where(F.col("deal_code").isNotNull())
        .groupBy("deal_code")
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    return rolled.select(*ROLLUP_COLUMNS)


COMBINED_COLUMNS = tuple(
    {"item_id": "item_id_deal", "sector": "sector_deal"}.get(c, c) for c in DEALS_COLUMNS
) + tuple({"item_id": "item_id_order", "sector": "sector_order"}.get(c, c) for c in ROLLUP_COLUMNS[1:])


def join_deals_orders(deals: DataFrame, rollup: DataFrame) -> DataFrame:
    """Every deal row with its work-order rollup attached (left join on exact deal code).

    Unmatched deals and deals without a code get nulls; deals sharing a code
    each get the full rollup; orphan work orders drop out.
    """
    d = deals.withColumnsRenamed({"item_id": "item_id_deal", "sector": "sector_deal"})
    r = rollup.withColumnsRenamed({"item_id": "item_id_order", "sector": "sector_order"})
    return d.join(r, on="deal_code", how="left").select(*COMBINED_COLUMNS)


def orphan_work_orders(work_orders: DataFrame, deals: DataFrame, slices: int = CODE_SLICES) -> DataFrame:
    """Work orders whose deal code is null ('no_code') or matches no deal exactly ('no_deal').

    Each code's work orders are spread over ``slices`` join keys, and every distinct deal code is repeated
    once per slice, so that a code with a large share of all rows does not end in one task.  The same
    holds for rows without a code.
    """
    every_slice = F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    codes = deals.select("deal_code").where(F.col("deal_code").isNotNull()).distinct().select("deal_code", every_slice.alias("_slice"))
    sliced = work_orders.withColumn("_slice", F.pmod(F.xxhash64("row_ord"), F.lit(slices)).cast("int"))
    orphans = sliced.join(codes, on=["deal_code", "_slice"], how="left_anti")
    return orphans.select(
        "row_ord",
        "item_id",
        "deal_code",
        "billed_value_excl_gst",
        F.when(F.col("deal_code").isNull(), F.lit("no_code")).otherwise(F.lit("no_deal")).alias("reason"),
    )


def orphan_rematches(work_orders: DataFrame, deals: DataFrame) -> DataFrame:
    """Orphan work orders whose deal is found once case and padding of the deal code are ignored.

    One row per such work order, with the number of matching deal rows and the code of the first one.
    Deals are reduced to one row per folded code before the join, so shared codes do not multiply rows.
    """
    folded = F.lower(strip_whitespace("deal_code"))
    codes = (
        deals.select(folded.alias("_code"), "deal_code", "row_ord")
        .where(F.col("_code") != "")
        .groupBy("_code")
        .agg(F.count(F.lit(1)).alias("matching_deals"), F.min_by("deal_code", "row_ord").alias("matched_code"))
    )
    orphans = orphan_work_orders(work_orders, deals).drop("reason").withColumn("_code", folded)
    return orphans.join(codes, "_code").select(
        "row_ord", "item_id", "deal_code", "billed_value_excl_gst", "matching_deals", "matched_code"
    )


def _one_deletion(code: str) -> Column:
    """The text and every text that leaves out one of its characters; texts one edit apart share one of these."""
    shorter = f"transform(sequence(1, char_length({code})), i -> concat(substring({code}, 1, i - 1), substring({code}, i + 1)))"
    return F.expr(f"array_distinct(array_append({shorter}, {code}))")


def typo_rematches(work_orders: DataFrame, deals: DataFrame) -> DataFrame:
    """Orphan work orders whose deal code is one mistyped, missing or extra character from that of a deal.

    Codes are compared without case and padding; those that match a deal so are left to
    :func:`orphan_rematches`.  ``candidate_codes`` lists all codes one edit away, ``matching_deals`` counts
    their deals, and ``matched_code`` is the deal's own code when there is one candidate.  Only codes that share
    a text with one character left out are compared, so the work grows with the codes, not with their pairs.
    """
    folded = F.lower(strip_whitespace("deal_code"))
    codes = (
        deals.select(folded.alias("_deal"), "deal_code", "row_ord")
        .where(F.col("_deal") != "")
        .groupBy("_deal")
        .agg(F.count(F.lit(1)).alias("_deals"), F.min_by("deal_code", "row_ord").alias("_written"))
    )
    orphans = orphan_work_orders(work_orders, deals).drop("reason").withColumn("_code", folded)
    unknown = orphans.select("_code").where(F.col("_code") != "").distinct().join(codes, F.col("_code") == F.col("_deal"), "left_anti")
    index = codes.select("_deal", "_deals", "_written", F.explode(_one_deletion("_deal")).alias("_part"))
    near = (
        unknown.select("_code", F.explode(_one_deletion("_code")).alias("_part"))
        .join(index, "_part")
        .where(F.levenshtein("_code", "_deal") == 1)
        .groupBy("_code", "_deal")
        .agg(F.first("_deals").alias("_deals"), F.first("_written").alias("_written"))
        .groupBy("_code")
        .agg(F.array_sort(F.collect_list("_deal")).alias("candidate_codes"), F.sum("_deals").alias("matching_deals"), F.first("_written").alias("_written"))
    )
    matched = F.when(F.size("candidate_codes") == 1, F.col("_written")).alias("matched_code")
    return orphans.join(near, "_code").select("row_ord", "item_id", "deal_code", "billed_value_excl_gst", "candidate_codes", "matching_deals", matched)
