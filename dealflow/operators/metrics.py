"""Business metrics over the deals, work-orders and combined tables.

Every metric is a hash aggregate that Spark splits into a partial aggregate
on each partition and a final one after the shuffle, so no group is gathered
in one place.  Money is summed as exact decimals and returned as doubles.
Grouped metrics leave out null keys; summaries always return one row, with 0
sums and null means on empty input.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealflow.functions.dates import days_floor, month_label, quarter_label, timestamp_literal
from dealflow.functions.text import strip_whitespace
from dealflow.operators.joins import sum0
from dealflow.operators.ranking import approximate_quantiles
from dealflow.schemas import OTHER_PROBABILITY_WEIGHT, PROBABILITY_WEIGHTS



def _dsum(col: str) -> Column:
    return sum0(col).cast("double")


def _mean(col: str) -> Column:
    """Mean of the non-null values, null when there are none."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def _rate(part: Column, whole: Column) -> Column:
    """100 * part / whole when whole is positive, else 0."""
    return F.when(whole > 0, F.lit(100.0) * part.cast("double") / whole.cast("double")).otherwise(F.lit(0.0))


def probability_weight(
    col: str = "closure_probability",
    weights: Mapping[str, float] = PROBABILITY_WEIGHTS,
    other: float = OTHER_PROBABILITY_WEIGHT,
) -> Column:
    """Weight of a closure-probability label; labels match exactly."""
    expr = None
    for label, w in weights.items():
        lit = F.lit(Decimal(str(w)))
        expr = F.when(F.col(col) == label, lit) if expr is None else expr.when(F.col(col) == label, lit)
    other_lit = F.lit(Decimal(str(other)))
    return other_lit if expr is None else expr.otherwise(other_lit)


def _month_start(col: str) -> Column:
    return F.trunc(F.col(col).cast("date"), "month")


def _quarter_start(col: str) -> Column:
    return F.trunc(F.col(col).cast("date"), "quarter")


# Pipeline ------------------------------------------------------------------


def deal_value_summary(deals: DataFrame) -> DataFrame:
    """Deal count, total value, mean of present values and how many were present."""
    return deals.agg(
        F.count(F.lit(1)).alias("total_deals"),
        _dsum("deal_value").alias("total_pipeline_value"),
        _mean("deal_value").alias("average_deal_size"),
        F.count("deal_value").alias("values_used"),
    )


def weighted_deal_value(
    deals: DataFrame,
    weights: Mapping[str, float] = PROBABILITY_WEIGHTS,
    other: float = OTHER_PROBABILITY_WEIGHT,
) -> DataFrame:
    """Sum of deal value times the weight of its closure-probability label."""
    weighted = F.col("deal_value") * probability_weight("closure_probability", weights, other)
    return deals.agg(F.coalesce(F.sum(weighted), F.lit(0)).cast("double").alias("weighted_pipeline_value"))


def pipeline_headline(
    deals: DataFrame,
    weights: Mapping[str, float] = PROBABILITY_WEIGHTS,
    other: float = OTHER_PROBABILITY_WEIGHT,
) -> DataFrame:
    """Summary and weighted value in one pass over the deals."""
    weighted = F.col("deal_value") * probability_weight("closure_probability", weights, other)
    return deals.agg(
        F.count(F.lit(1)).alias("total_deals"),
        _dsum("deal_value").alias("total_value"),
        _mean("deal_value").alias("average_deal_size"),
        F.count("deal_value").alias("values_used"),
        F.coalesce(F.sum(weighted), F.lit(0)).cast("double").alias("weighted_value"),
    )


def deals_by_stage(deals: DataFrame) -> DataFrame:
    """Deals per non-null stage, largest first."""
    return (
        deals.where(F.col("deal_stage").isNotNull())
        .groupBy("deal_stage")
        .agg(F.count(F.lit(1)).alias("deal_count"))
        .orderBy(F.desc("deal_count"), "deal_stage")
    )


def deals_by_probability(deals: DataFrame) -> DataFrame:
    """Deals per closure-probability label, largest first."""
    return (
        deals.where(F.col("closure_probability").isNotNull())
        .groupBy("closure_probability")
        .agg(F.count(F.lit(1)).alias("deal_count"))
        .orderBy(F.desc("deal_count"), "closure_probability")
    )


def monthly_deal_trend(deals: DataFrame) -> DataFrame:
    """Deals per calendar month of close date; empty months get no row."""
    return (
        deals.where(F.col("close_date").isNotNull())
        .groupBy(_month_start("close_date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("deal_count"))
        .select("month_start", month_label("month_start").alias("month_year"), "deal_count")
        .orderBy("month_start")
    )


def top_deals(deals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest deals by value; ties to the earlier row, unvalued deals last.

    Planned as a bounded top-k (``TakeOrderedAndProject``): each partition
    keeps its own ``k`` best rows, so no full sort happens.
    """
    top = deals.orderBy(F.desc_nulls_last("deal_value"), F.asc("row_ord")).limit(k)
    # The window runs over at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("deal_value"), F.asc("row_ord")))
    return top.select(
        rank.cast("int").alias("rank"), "deal_code", "client_code", "deal_value", "closure_probability"
    )


# Revenue -------------------------------------------------------------------


def revenue_summary(work_orders: DataFrame) -> DataFrame:
    """Billed, collected, receivable (their difference) and collection rate."""
    billed = sum0("billed_value_excl_gst")
    collected = sum0("collected_amount")
    agg = work_orders.agg(
        F.count(F.lit(1)).alias("total_records"),
        billed.alias("_billed"),
        collected.alias("_collected"),
        F.count("billed_value_excl_gst").alias("billed_values_used"),
        F.count("collected_amount").alias("collected_values_used"),
    )
    return agg.select(
        "total_records",
        F.col("_billed").cast("double").alias("total_billed"),
        F.col("_collected").cast("double").alias("total_collected"),
        (F.col("_billed") - F.col("_collected")).cast("double").alias("total_receivable"),
        _rate(F.col("_collected"), F.col("_billed")).alias("collection_rate"),
        "billed_values_used",
        "collected_values_used",
    )


def revenue_by_sector(work_orders: DataFrame) -> DataFrame:
    """Billed value per non-null work-order sector, largest first."""
    return (
        work_orders.where(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(_dsum("billed_value_excl_gst").alias("billed"))
        .orderBy(F.desc("billed"), "sector")
    )


def monthly_revenue_trend(work_orders: DataFrame) -> DataFrame:
    """Billed value per calendar month of PO date; empty months get no row."""
    return (
        work_orders.where(F.col("po_date").isNotNull())
        .groupBy(_month_start("po_date").alias("month_start"))
        .agg(_dsum("billed_value_excl_gst").alias("billed"))
        .select("month_start", month_label("month_start").alias("month_year"), "billed")
        .orderBy("month_start")
    )


def quarterly_sector_revenue(work_orders: DataFrame) -> DataFrame:
    """Billed, collected and receivable per work-order sector and calendar quarter of PO date."""
    agg = (
        work_orders.where(F.col("sector").isNotNull() & F.col("po_date").isNotNull())
        .groupBy("sector", _quarter_start("po_date").alias("quarter_start"))
        .agg(
            F.count(F.lit(1)).alias("work_orders"),
            sum0("billed_value_excl_gst").alias("_billed"),
            sum0("collected_amount").alias("_collected"),
        )
    )
    return agg.select(
        "sector",
        "quarter_start",
        quarter_label("quarter_start").alias("quarter"),
        "work_orders",
        F.col("_billed").cast("double").alias("billed"),
        F.col("_collected").cast("double").alias("collected"),
        (F.col("_billed") - F.col("_collected")).cast("double").alias("receivable"),
    ).orderBy("sector", "quarter_start")


def receivables_by_customer(work_orders: DataFrame) -> DataFrame:
    """Billed, collected, outstanding and collection rate per work-order customer."""
    agg = (
        work_orders.where(F.col("customer_code").isNotNull())
        .groupBy("customer_code")
        .agg(
            F.count(F.lit(1)).alias("work_orders"),
            sum0("billed_value_excl_gst").alias("_billed"),
            sum0("collected_amount").alias("_collected"),
        )
    )
    return agg.select(
        "customer_code",
        "work_orders",
        F.col("_billed").cast("double").alias("billed"),
        F.col("_collected").cast("double").alias("collected"),
        (F.col("_billed") - F.col("_collected")).cast("double").alias("receivable"),
        _rate(F.col("_collected"), F.col("_billed")).alias("collection_rate"),
    )


# Sectors -------------------------------------------------------------------


def sector_performance(combined: DataFrame) -> DataFrame:
    """Per deal sector: deal value, coded deals, attached billed and collected revenue, average size.

    The average divides by coded deals, so unvalued deals lower it.  Deals
    sharing a code each carry the full rollup.
    """
    sector = "sector_deal" if "sector_deal" in combined.columns else "sector"
    agg = (
        combined.where(F.col(sector).isNotNull())
        .groupBy(F.col(sector).alias("sector"))
        .agg(
            sum0("deal_value").alias("_pipeline"),
            F.count("deal_code").alias("deal_count"),
            sum0("billed_value_excl_gst").alias("_billed"),
            sum0("collected_amount").alias("_collected"),
        )
    )
    return _sector_rows(agg)


def _sector_rows(agg: DataFrame) -> DataFrame:
    return agg.select(
        "sector",
        F.col("_pipeline").cast("double").alias("pipeline_value"),
        "deal_count",
        F.col("_billed").cast("double").alias("billed_revenue"),
        F.col("_collected").cast("double").alias("collected_revenue"),
        F.try_divide(F.col("_pipeline").cast("double"), F.col("deal_count")).alias("avg_deal_size"),
    ).orderBy("sector")


def sector_performance_from(deals: DataFrame, work_orders: DataFrame) -> DataFrame:
    """:func:`sector_performance` of the rolled-up join, without building the join.

    Deals are first reduced to one row per (sector, deal code) with their row
    count and value, and work orders to one row per code with their sums.  The
    join then sees at most one row per pair, so a deal code shared by very
    many deals cannot skew it, and each code's revenue is counted once per
    deal row by multiplying with the row count.  Sums are exact decimals, so
    the result equals the plain form.
    """
    per_code = (
        deals.where(F.col("sector").isNotNull())
        .groupBy("sector", "deal_code")
        .agg(F.count(F.lit(1)).alias("_rows"), sum0("deal_value").alias("_value"))
    )
    orders = (
        work_orders.where(F.col("deal_code").isNotNull())
        .groupBy("deal_code")
        .agg(sum0("billed_value_excl_gst").alias("_b"), sum0("collected_amount").alias("_c"))
    )
    joined = per_code.join(orders, on="deal_code", how="left")
    coded = F.when(F.col("deal_code").isNotNull(), F.col("_rows")).otherwise(F.lit(0))
    agg = joined.groupBy("sector").agg(
        sum0("_value").alias("_pipeline"),
        F.coalesce(F.sum(coded), F.lit(0)).cast("bigint").alias("deal_count"),
        F.coalesce(F.sum(F.col("_b") * F.col("_rows")), F.lit(0)).alias("_billed"),
        F.coalesce(F.sum(F.col("_c") * F.col("_rows")), F.lit(0)).alias("_collected"),
    )
    return _sector_rows(agg)


def sector_totals(performance: DataFrame) -> DataFrame:
    """Number of sectors, total deal value and total billed revenue over the sector rows."""
    return performance.agg(
        F.count(F.lit(1)).alias("sectors_analyzed"),
        F.coalesce(F.sum("pipeline_value"), F.lit(0.0)).alias("total_pipeline"),
        F.coalesce(F.sum("billed_revenue"), F.lit(0.0)).alias("total_revenue"),
    )


def monthly_deal_value_by_sector(deals: DataFrame) -> DataFrame:
    """Deal count and value per deal sector and calendar month of close date."""
    return (
        deals.where(F.col("sector").isNotNull() & F.col("close_date").isNotNull())
        .groupBy("sector", _month_start("close_date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("deal_count"), _dsum("deal_value").alias("total_value"))
        .select("sector", "month_start", month_label("month_start").alias("month_year"), "deal_count", "total_value")
        .orderBy("sector", "month_start")
    )


# Owners --------------------------------------------------------------------


def owner_performance(deals: DataFrame) -> DataFrame:
    """Per owner: total value, mean of valued deals and number of coded deals, largest total first."""
    return (
        deals.where(F.col("owner_code").isNotNull())
        .groupBy(F.col("owner_code").alias("owner"))
        .agg(
            _dsum("deal_value").alias("total_value"),
            _mean("deal_value").alias("avg_deal_size"),
            F.count("deal_code").alias("deal_count"),
        )
        .orderBy(F.desc("total_value"), "owner")
    )


def owner_workload(performance: DataFrame) -> DataFrame:
    """Number of owners and the mean number of deals per owner."""
    return performance.agg(
        F.count(F.lit(1)).alias("total_owners"),
        F.avg(F.col("deal_count").cast("double")).alias("avg_deals_per_owner"),
    )


# Operations ----------------------------------------------------------------


def _cycle_days() -> Column:
    return days_floor("created_date", "close_date")


def deal_cycle_time(deals: DataFrame) -> DataFrame:
    """Mean and exact median of signed whole days from creation to close.

    The exact median gathers distinct day counts only, which the calendar
    bounds, so its buffer stays small however many deals there are.
    """
    cycles = deals.where(F.col("created_date").isNotNull() & F.col("close_date").isNotNull()).select(
        _cycle_days().alias("cycle")
    )
    return cycles.agg(
        F.avg(F.col("cycle").cast("double")).alias("avg_cycle_days"),
        F.median(F.col("cycle").cast("double")).alias("median_cycle_days"),
        F.count(F.lit(1)).alias("deals_with_cycle_data"),
    )


def cycle_time_median_approx(deals: DataFrame) -> DataFrame:
    """Per deal sector: exact count of deals with both dates and their median cycle in days.

    The median is exact and interpolated, which meets any rank tolerance even
    for sectors with a handful of deals; its buffer holds distinct day
    counts, which the calendar bounds, so a large sector stays cheap.
    """
    rows = deals.where(
        F.col("sector").isNotNull() & F.col("created_date").isNotNull() & F.col("close_date").isNotNull()
    ).select("sector", _cycle_days().alias("cycle"))
    return rows.groupBy("sector").agg(
        F.count(F.lit(1)).alias("deals_with_cycle_data"),
        F.median(F.col("cycle").cast("double")).alias("median_cycle_days"),
    )


def _status_is(label: str, trim: bool = False) -> Column:
    status = strip_whitespace("deal_status") if trim else F.col("deal_status")
    return F.lower(status) == F.lit(label)


def conversion_rates(deals: DataFrame) -> DataFrame:
    """Won and lost deals as percentages of all deals (status compared untrimmed, any case)."""
    agg = deals.agg(
        F.count(F.lit(1)).alias("total_deals"),
        F.count_if(_status_is("won")).alias("won_deals"),
        F.count_if(_status_is("lost")).alias("lost_deals"),
    )
    return agg.select(
        "total_deals",
        "won_deals",
        "lost_deals",
        _rate(F.col("won_deals"), F.col("total_deals")).alias("conversion_rate"),
        _rate(F.col("lost_deals"), F.col("total_deals")).alias("loss_rate"),
    )


def sector_conversion_rates(deals: DataFrame) -> DataFrame:
    """Won and lost shares of deals per deal sector."""
    agg = (
        deals.where(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(
            F.count(F.lit(1)).alias("total_deals"),
            F.count_if(_status_is("won")).alias("won_deals"),
            F.count_if(_status_is("lost")).alias("lost_deals"),
        )
    )
    return agg.select(
        "sector",
        "total_deals",
        "won_deals",
        "lost_deals",
        _rate(F.col("won_deals"), F.col("total_deals")).alias("conversion_rate"),
        _rate(F.col("lost_deals"), F.col("total_deals")).alias("loss_rate"),
    ).orderBy("sector")


def operational_metrics(deals: DataFrame) -> DataFrame:
    """Cycle time and win and loss rates of the same deals in one row, from one aggregate pass.

    The cycle is null unless both dates are present, and the mean, median
    and count skip nulls, so they cover exactly the deals with both dates.
    """
    cycle = _cycle_days().cast("double")
    agg = deals.agg(
        F.avg(cycle).alias("avg_cycle_days"),
        F.median(cycle).alias("median_cycle_days"),
        F.count(cycle).alias("deals_with_cycle_data"),
        F.count(F.lit(1)).alias("total_deals"),
        F.count_if(_status_is("won")).alias("won_deals"),
        F.count_if(_status_is("lost")).alias("lost_deals"),
    )
    return agg.select(
        "avg_cycle_days",
        "median_cycle_days",
        "deals_with_cycle_data",
        "total_deals",
        "won_deals",
        "lost_deals",
        _rate(F.col("won_deals"), F.col("total_deals")).alias("conversion_rate"),
        _rate(F.col("lost_deals"), F.col("total_deals")).alias("loss_rate"),
    )


def probability_calibration(
    deals: DataFrame,
    weights: Mapping[str, float] = PROBABILITY_WEIGHTS,
    other: float = OTHER_PROBABILITY_WEIGHT,
) -> DataFrame:
    """Per probability label among closed deals: observed win share against the fixed weight.

    A deal is closed when its status, trimmed and lower-cased, is 'won' or 'lost'.
    """
    won = _status_is("won", trim=True)
    closed = won | _status_is("lost", trim=True)
    agg = (
        deals.where(closed)
        .groupBy("closure_probability")
        .agg(F.count(F.lit(1)).alias("closed_deals"), F.count_if(won).alias("won_deals"))
    )
    return agg.select(
        "closure_probability",
        "closed_deals",
        "won_deals",
        (F.col("won_deals").cast("double") / F.col("closed_deals")).alias("win_share"),
        probability_weight("closure_probability", weights, other).cast("double").alias("assumed_weight"),
    ).orderBy("closure_probability")


def deal_value_quantiles_approx(deals: DataFrame, probabilities=(0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)) -> DataFrame:
    """Approximate quantiles of deal value, one row per probability (see :func:`approximate_quantiles`)."""
    return approximate_quantiles(deals, "deal_value", probabilities)


# Age buckets of receivables: (label, lowest age in days, highest age in days).
AGING_BUCKETS = (("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("91-180", 91, 180), ("over 180", 181, None))


def receivables_aging(work_orders: DataFrame, as_of) -> DataFrame:
    """Billed, collected and receivable amounts per age of the PO date as of a moment.

    Age is whole days from PO date to ``as_of``, floored.  Buckets are
    0-30, 31-60, 61-90, 91-180 and over 180 days; work orders without a PO
    date, or dated after ``as_of``, form their own buckets ('no PO date',
    'future').  ``bucket_order`` sorts the report.
    """
    from dealflow.functions.dates import timestamp_literal

    age = days_floor(F.col("po_date"), timestamp_literal(as_of))
    bucket = F.when(F.col("po_date").isNull(), F.lit("no PO date")).when(age < 0, F.lit("future"))
    order = F.when(F.col("po_date").isNull(), F.lit(len(AGING_BUCKETS) + 1)).when(age < 0, F.lit(0))
    for i, (label, low, high) in enumerate(AGING_BUCKETS, start=1):
        cond = age >= low if high is None else (age >= low) & (age <= high)
        bucket = bucket.when(cond, F.lit(label))
        order = order.when(cond, F.lit(i))
    agg = work_orders.groupBy(bucket.alias("aging_bucket"), order.alias("bucket_order")).agg(
        F.count(F.lit(1)).alias("work_orders"),
        sum0("billed_value_excl_gst").alias("_billed"),
        sum0("collected_amount").alias("_collected"),
    )
    return agg.select(
        "aging_bucket",
        F.col("bucket_order").cast("int").alias("bucket_order"),
        "work_orders",
        F.col("_billed").cast("double").alias("billed"),
        F.col("_collected").cast("double").alias("collected"),
        (F.col("_billed") - F.col("_collected")).cast("double").alias("receivable"),
    ).orderBy("bucket_order")


def owner_pipeline_by_stage(deals: DataFrame) -> DataFrame:
    """Deals and deal value per owner and stage, for workload beyond plain counts.

    Rows without an owner or a stage are left out; values sum as in the
    other pipeline figures (0 when none is present).
    """
    return (
        deals.where(F.col("owner_code").isNotNull() & F.col("deal_stage").isNotNull())
        .groupBy(F.col("owner_code").alias("owner"), "deal_stage")
        .agg(
            F.count(F.lit(1)).alias("deal_count"),
            _dsum("deal_value").alias("total_value"),
            F.count("deal_value").alias("values_used"),
        )
        .orderBy("owner", "deal_stage")
    )


# Drill-down and survival -----------------------------------------------------


def deal_facets(deals: DataFrame, columns: tuple[str, ...] = ("deal_stage", "sector", "owner_code")) -> DataFrame:
    """Deal count, value and valued deals for every combination of ``columns``, from none to all of them.

    A column left out of a combination is null, which means 'all'.  Deals without a value in a chosen column
    are left out there.  The row over all deals exists even without deals.
    """
    chosen = [(F.grouping(c) == 0).alias(f"_by_{c}") for c in columns]
    measures = {"deal_count": F.count(F.lit(1)), "deal_value": sum0("deal_value").cast("decimal(38,4)"), "valued_deals": F.count("deal_value")}
    facets = deals.cube(*columns).agg(*[m.alias(n) for n, m in measures.items()], *chosen)
    for c in columns:
        facets = facets.where(~F.col(f"_by_{c}") | F.col(c).isNotNull())
    # Grouping no rows gives none, so an empty one is added to the row over all deals.
    none = deals.sparkSession.range(1).select(*[F.lit(None).cast("string").alias(c) for c in columns], *[F.lit(0).alias(m) for m in measures])
    rows = facets.select(*columns, *measures).unionByName(none).groupBy(*columns)
    return rows.agg(F.sum("deal_count").alias("deal_count"), F.sum("deal_value").cast("double").alias("deal_value"), F.sum("valued_deals").alias("valued_deals"))


def close_time_survival(deals: DataFrame, as_of) -> DataFrame:
    """Share of deals still open after each number of days at which a deal closed (Kaplan-Meier estimate).

    Open deals count for as long as they have been open by ``as_of``.  Deals that are neither closed by then
    nor open have no known length and are left out, as are negative lengths.
    """
    moment = timestamp_literal(as_of)
    timed = deals.where(F.col("created_date").isNotNull()).withColumn("_as_of", moment)
    closed = F.coalesce(F.col("close_date") <= F.col("_as_of"), F.lit(False))
    still_open = (F.col("close_date") > F.col("_as_of")) | (F.col("close_date").isNull() & (F.lower("deal_status") == "open"))
    end = F.when(closed, F.col("close_date")).when(still_open, F.col("_as_of"))
    lengths = timed.select(closed.alias("_closed"), end.alias("_end"), "created_date").select("_closed", days_floor("created_date", "_end").alias("days")).where("days >= 0")
    # From here on there is one row per number of days, which the calendar bounds.
    per_day = lengths.groupBy("days").agg(F.count(F.lit(1)).alias("_deals"), F.count_if("_closed").alias("closed"))
    at_risk = per_day.withColumn("at_risk", F.sum("_deals").over(Window.orderBy(F.desc("days")))).where("closed > 0")
    left = F.product(1 - F.col("closed") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "closed", left.alias("still_open"))
