"""Risk rules over deals and work orders, and the risk register built from them.

Each rule is a filter plus a message, with no shuffle except where a
threshold over all deals is needed: the value percentile is a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.dates import days_floor, timestamp_literal
from dealflow.functions.formatting import format_amount
from dealflow.operators.ranking import approximate_quantiles, exact_quantiles, number_rows

RISK_COLUMNS = ("row_ord", "risk_type", "id", "severity", "message")

STALLED_DAYS = 90
HIGH_VALUE_QUANTILE = 0.75


def _status_is_open():
    return F.lower(F.col("deal_status")) == F.lit("open")


def stalled_deals(deals: DataFrame, as_of, days: int = STALLED_DAYS) -> DataFrame:
    """Open deals (status 'open' in any case, untrimmed) older than ``days`` whole days.

    Age counts from ``created_date`` to ``as_of``, floored; a missing creation
    date counts as age 0.
    """
    age = F.coalesce(days_floor(F.col("created_date"), timestamp_literal(as_of)), F.lit(0))
    rows = deals.select("row_ord", "deal_code", "deal_status", "deal_stage", age.alias("_age"))
    return rows.where(_status_is_open() & (F.col("_age") > days)).select(
        "row_ord",
        F.lit("Stalled Deal").alias("risk_type"),
        F.col("deal_code").alias("id"),
        F.lit("Medium").alias("severity"),
        F.concat(
            F.lit("Deal open for "),
            F.col("_age").cast("string"),
            F.lit(" days in stage '"),
            F.coalesce(F.col("deal_stage"), F.lit("None")),
            F.lit("'"),
        ).alias("message"),
    )


def deal_value_threshold(deals: DataFrame, q: float = HIGH_VALUE_QUANTILE, approximate: bool = False) -> DataFrame:
    """One row, ``threshold``: the q-quantile of all non-null deal values.

    Exact by default, with linear interpolation between ranks, else from a sketch.
    """
    quantiles = approximate_quantiles if approximate else exact_quantiles
    return quantiles(deals, "deal_value", [q]).select(F.col("value").alias("threshold"))


def high_value_low_probability(
    deals: DataFrame, q: float = HIGH_VALUE_QUANTILE, approximate: bool = False
) -> DataFrame:
    """Deals valued above the q-quantile of all deal values whose probability is exactly 'Low'."""
    threshold = deal_value_threshold(deals, q, approximate).scalar()
    rows = deals.where(
        (F.col("deal_value").cast("double") > threshold) & (F.col("closure_probability") == F.lit("Low"))
    )
    return rows.select(
        "row_ord",
        F.lit("High Value Risk").alias("risk_type"),
        F.col("deal_code").alias("id"),
        F.lit("High").alias("severity"),
        F.concat(F.lit("High value deal ("), format_amount("deal_value"), F.lit(") with Low probability")).alias(
            "message"
        ),
    )


def collection_risks(work_orders: DataFrame) -> DataFrame:
    """Work orders billed above 0 with exactly 0 collected; a null collected amount does not count."""
    rows = work_orders.where((F.col("billed_value_excl_gst") > 0) & (F.col("collected_amount") == 0))
    return rows.select(
        "row_ord",
        F.lit("Collection Risk").alias("risk_type"),
        F.col("deal_code").alias("id"),
        F.lit("High").alias("severity"),
        F.concat(F.lit("Billed "), format_amount("billed_value_excl_gst"), F.lit(" but 0 collected")).alias("message"),
    )


def risk_rows(
    deals: DataFrame,
    work_orders: DataFrame,
    as_of,
    days: int = STALLED_DAYS,
    q: float = HIGH_VALUE_QUANTILE,
    approximate: bool = False,
) -> DataFrame:
    """All risks of the three rules, in no order; ``rule`` is 1, 2 or 3.

    No deduplication: a deal can appear under several rules.
    """
    return (
        stalled_deals(deals, as_of, days).withColumn("rule", F.lit(1))
        .unionByName(high_value_low_probability(deals, q, approximate).withColumn("rule", F.lit(2)))
        .unionByName(collection_risks(work_orders).withColumn("rule", F.lit(3)))
    )


def risk_register(
    deals: DataFrame,
    work_orders: DataFrame,
    as_of,
    days: int = STALLED_DAYS,
    q: float = HIGH_VALUE_QUANTILE,
    approximate: bool = False,
) -> DataFrame:
    """Stalled deals, then high-value low-probability deals, then collection risks, numbered by ``seq``.

    Within each rule rows follow ``row_ord``.
    """
    numbered = number_rows(risk_rows(deals, work_orders, as_of, days, q, approximate), ["rule", "row_ord"], name="seq")
    return numbered.select("seq", *RISK_COLUMNS).orderBy("seq")


def risk_summary(register: DataFrame) -> DataFrame:
    """Risks by severity: total, high, medium and low."""
    return register.agg(
        F.count(F.lit(1)).alias("total_risks"),
        F.count_if(F.col("severity") == "High").alias("high"),
        F.count_if(F.col("severity") == "Medium").alias("medium"),
        F.count_if(F.col("severity") == "Low").alias("low"),
    )


def owner_risk_exposure(register: DataFrame, deals: DataFrame) -> DataFrame:
    """Risks of each kind per deal owner.

    A stalled or high-value risk belongs to the owner of its deal row; a
    collection risk to every distinct owner among deals whose code equals its
    id.  Collection risks are counted and owners deduplicated per code before
    the join, so a code adds one row per distinct owner however often it occurs.
    """
    by_row = deals.select("row_ord", "owner_code")
    deal_risks = (
        register.where(F.col("risk_type").isin("Stalled Deal", "High Value Risk"))
        .join(by_row, "row_ord")
        .select("owner_code", "risk_type", F.lit(1).cast("bigint").alias("risks"))
    )
    code_owners = (
        deals.where(F.col("deal_code").isNotNull() & F.col("owner_code").isNotNull())
        .select(F.col("deal_code").alias("id"), "owner_code")
        .distinct()
    )
    collection = (
        register.where(F.col("risk_type") == "Collection Risk")
        .groupBy("id", "risk_type")
        .agg(F.count(F.lit(1)).alias("risks"))
        .join(code_owners, "id")
        .select("owner_code", "risk_type", "risks")
    )

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("risk_type") == kind, F.col("risks"))), F.lit(0))

    counts = (
        deal_risks.unionByName(collection)
        .where(F.col("owner_code").isNotNull())
        .groupBy(F.col("owner_code").alias("owner"))
        .agg(
            total("Stalled Deal").alias("stalled_deals"),
            total("High Value Risk").alias("high_value_risks"),
            total("Collection Risk").alias("collection_risks"),
        )
    )
    return counts.withColumn(
        "total_risks", F.col("stalled_deals") + F.col("high_value_risks") + F.col("collection_risks")
    ).orderBy(F.desc("total_risks"), "owner")


def overdue_open_deals(deals: DataFrame, as_of) -> DataFrame:
    """Open deals whose tentative close date is strictly before ``as_of``, with days overdue (floored)."""
    as_of_ts = timestamp_literal(as_of)
    return deals.where(_status_is_open() & (F.col("tentative_close_date") < as_of_ts)).select(
        "row_ord",
        "deal_code",
        "owner_code",
        "tentative_close_date",
        days_floor(F.col("tentative_close_date"), as_of_ts).alias("days_overdue"),
    )
