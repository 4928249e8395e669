"""Forecasting monthly billed revenue from the months before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.dates import timestamp_literal

HORIZON = 6
RECENT_MONTHS = 12


def revenue_forecast(monthly: DataFrame, as_of, horizon: int = HORIZON, recent: int = RECENT_MONTHS) -> DataFrame:
    """Forecasts for the ``horizon`` months from ``as_of``'s month on, and for the ``horizon`` months before it.

    ``monthly`` holds ``month_start`` and ``billed``.  Each forecast is the mean billed value of the last
    ``recent`` calendar months before its period that have a value, halfway to the mean of all earlier
    months: recent months follow a change of level, the long mean steadies them.  It is 0 without any
    earlier month.  ``holdout`` rows show how the same method did on the last complete months, with
    ``actual`` for comparison (0 for a month without billing); ``future`` rows have no actual value.
    """
    this_month = F.trunc(timestamp_literal(as_of), "month")
    starts = monthly.sparkSession.range(1).select(
        F.explode(
            F.array(
                F.struct(F.lit("holdout").alias("role"), F.add_months(this_month, -horizon).alias("first")),
                F.struct(F.lit("future").alias("role"), this_month.alias("first")),
            )
        ).alias("p")
    ).select("p.*")
    series = monthly.select(F.col("month_start").cast("date").alias("month_start"), F.col("billed").cast("double").alias("billed"))
    # One row per calendar month and one per period: both sides are bounded by the calendar.
    is_recent = F.col("month_start") >= F.add_months(F.col("first"), -recent)
    level = (
        starts.join(series, F.col("month_start") < F.col("first"), "left")
        .groupBy("role", "first")
        .agg(F.avg("billed").alias("_all"), F.avg(F.when(is_recent, F.col("billed"))).alias("_recent"))
    )
    forecast = F.coalesce((F.coalesce("_recent", "_all") + F.col("_all")) / 2, F.lit(0.0))
    months = level.select(
        F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_i"), "role", "first", forecast.alias("forecast")
    ).select(F.expr("add_months(first, _i)").alias("month_start"), "role", "forecast")
    actual = F.when(F.col("role") == "holdout", F.coalesce("billed", F.lit(0.0)))
    return months.join(series, "month_start", "left").select("month_start", "role", actual.alias("actual"), "forecast")
