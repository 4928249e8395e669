"""Many requested reports from one pass over the cleaned boards.

Requests are data: each names an analysis and its filters.  Rows are first reduced to cells, one per
combination of the filtered labels, the date and the grouping label.  Each distinct set of filters then
picks its cells, and all figures are sums over cells.  So another request costs a few more cells to add
up, not another scan.  Analyses that take no filters are computed once for all their requests.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealflow.functions.dates import month_label, read_bound
from dealflow.operators import metrics, quality, risk
from dealflow.plans.store import publish, read_table
from dealflow.schemas import PIPELINE_CRITICAL_FIELDS, REVENUE_CRITICAL_FIELDS
from dealflow.session import work_folder

log = logging.getLogger(__name__)

#: The columns that each filtered analysis searches, by filter.
DEAL_FILTERS = {"sector": "sector", "status": "deal_status", "owner": "owner_code", "probability": "closure_probability"}
ORDER_FILTERS = {"sector": "sector", "status": "execution_status"}
FILTERED = {"deal_analysis": DEAL_FILTERS, "revenue_analysis": ORDER_FILTERS}
UNFILTERED = ("risk_assessment", "sector_analysis", "resource_utilization", "operational_metrics")
_PATTERNS = ("sector", "status", "owner")
REPORT_COLUMNS = ("request_id", "section", "label", "measure", "value", "detail")


def read_requests(requests: DataFrame) -> DataFrame:
    """Requests with the ``analysis`` to run, the filters it uses, ``valid`` and ``run``, equal for equal work.

    Patterns are lower-cased; an empty filter is null, as is a date that cannot be read.  An unknown
    analysis becomes an unfiltered deal analysis.  Requests with an invalid pattern are not ``valid``.
    """
    bound = F.udf(lambda text: read_bound(text), "string")
    known = F.col("analysis").isin(*FILTERED, *UNFILTERED)

    def used(name: str, value: Column) -> Column:
        takes = [a for a, filters in FILTERED.items() if name in filters or name.startswith("date")]
        return F.when(F.col("analysis").isin(*takes), value).alias(name)

    read = requests.select(
        "request_id",
        F.when(known, F.col("analysis")).otherwise(F.lit("deal_analysis")).alias("analysis"),
        *[used(name, F.lower(F.nullif(F.col(name), F.lit("")))) for name in DEAL_FILTERS],
        *[used(name, bound(name).cast("timestamp_ntz")) for name in ("date_range_start", "date_range_end")],
    )
    compiled = [F.expr(f"{name} IS NULL OR try_reflect('java.util.regex.Pattern', 'compile', {name}) IS NOT NULL") for name in _PATTERNS]
    filters = [c for c in read.columns if c != "request_id"]
    return read.select("*", (compiled[0] & compiled[1] & compiled[2]).alias("valid"), F.to_json(F.struct(*filters)).alias("run"))


def _runs_by_labels(rows: DataFrame, runs: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """For each combination of filtered labels in ``rows`` the runs whose filters on labels keep it.

    A pattern is tried once on each distinct value of its column.
    """
    labels, tests = rows.select(*[F.col(c).alias(f"_kept_{c}") for c in columns.values()]).distinct(), []
    for name, column in columns.items():
        if name not in _PATTERNS:
            tests.append(f"(r.{name} IS NULL OR coalesce(lower(_kept_{column}) = r.{name}, false))")
            continue
        patterns = runs.agg(F.collect_set(name)).scalar()
        values = rows.select(F.col(column).alias(f"_kept_{column}")).where(F.col(column).isNotNull()).distinct().withColumn("_patterns", patterns)
        found = values.select(f"_kept_{column}", F.expr(f"filter(_patterns, p -> lower(_kept_{column}) RLIKE p)").alias(f"_found_{name}"))
        labels = labels.join(found, f"_kept_{column}", "left")
        tests.append(f"(r.{name} IS NULL OR coalesce(array_contains(_found_{name}, r.{name}), false))")
    every = runs.agg(F.collect_list(F.struct("run", *columns, "date_range_start", "date_range_end"))).scalar()
    kept = labels.withColumn("_runs", every).withColumn("_run", F.explode(F.expr(f"filter(_runs, r -> {' AND '.join(tests)})")))
    return kept.select(*[f"_kept_{c}" for c in columns.values()], "_run.run", "_run.date_range_start", "_run.date_range_end")


def _matches(cells: DataFrame, kept: DataFrame, date_col: str) -> DataFrame:
    """Every cell once for each run that keeps its labels and its date, with the ``run``."""
    same = [F.col(c.removeprefix("_kept_")).eqNullSafe(F.col(c)) for c in kept.columns if c.startswith("_kept_")]
    start, end = F.col("date_range_start"), F.col("date_range_end")
    within = (start.isNull() | F.coalesce(F.col(date_col) >= start, F.lit(False))) & (end.isNull() | F.coalesce(F.col(date_col) <= end, F.lit(False)))
    return cells.join(kept, same).where(within).select("run", *cells.columns)


def _section(df: DataFrame, section: str, measures: Mapping[str, Column] | tuple[str, ...], label: Column | None = None, detail: Column | None = None) -> DataFrame:
    """One row per row of ``df`` and measure, in the form of a report."""
    values = measures if isinstance(measures, Mapping) else {m: F.col(m) for m in measures}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), v.cast("double").alias("value")) for name, v in values.items()])).alias("m")
    text = (F.lit(None) if detail is None else detail).cast("string").alias("detail")
    return df.select("run", F.lit(section).alias("section"), (F.lit("") if label is None else label.cast("string")).alias("label"), text, each).select(
        "run", "section", "label", F.col("m.measure").alias("measure"), F.col("m.value").alias("value"), "detail"
    )


def _grouped(hits: DataFrame, section: str, label: str, measure: str, total: str) -> DataFrame:
    sums = hits.where(F.col(label).isNotNull()).groupBy("run", label).agg(F.sum(total).alias("_sum"))
    return _section(sums, section, {measure: F.col("_sum")}, F.col(label))


def _monthly(hits: DataFrame, section: str, measure: str, total: str) -> DataFrame:
    return _grouped(hits.withColumn("month_year", month_label("month_start")), section, "month_year", measure, total)


def _null_sections(totals: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    nulls = totals.select("run", "rows", F.explode(F.array(*[F.struct(F.lit(f).alias("field"), (F.col("rows") - F.col(f"_{f}")).alias("nulls")) for f in fields])).alias("f"))
    nulls = nulls.select("run", "rows", "f.field", "f.nulls").where("nulls > 0")
    return _section(nulls, "critical_field_nulls", {"null_count": F.col("nulls"), "total_records": F.col("rows")}, F.col("field"), quality.null_warning("field", "nulls", "rows"))


def _cells(rows: DataFrame, keys: list[str], money: tuple[str, ...], fields: tuple[str, ...]) -> DataFrame:
    """Rows counted and summed per combination of ``keys``; ``_<field>`` counts its non-null values."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)").alias(c) for c in money]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *sums, *[F.count(f).alias(f"_{f}") for f in fields])


def _totals(runs: DataFrame, hits: DataFrame, sums: list[str]) -> DataFrame:
    """Sums per run, 0 for runs that keep nothing."""
    found = hits.groupBy("run").agg(*[F.sum(c).alias(c) for c in sums])
    return runs.select("run").join(found, "run", "left").select("run", *[F.coalesce(c, F.lit(0)).alias(c) for c in sums])


def deal_reports(deals: DataFrame, runs: DataFrame, store) -> list[DataFrame]:
    """The sections of the deal analysis for every run; ``store`` writes a table once and reads it back."""
    keys = [*DEAL_FILTERS.values(), "close_date"]
    fields = PIPELINE_CRITICAL_FIELDS
    kept = store(_runs_by_labels(deals, runs, DEAL_FILTERS), "deal-labels")
    hits = _matches(_cells(deals, [*keys, "deal_stage"], ("deal_value",), fields), kept, "close_date")
    hits = hits.withColumns({"weighted": F.col("deal_value") * metrics.probability_weight(), "month_start": F.trunc(F.col("close_date").cast("date"), "month")})
    sums = ["rows", "deal_value", "weighted", *[f"_{f}" for f in fields]]
    hits = store(hits.groupBy("run", "deal_stage", "closure_probability", "month_start").agg(*[F.sum(c).alias(c) for c in sums]), "deal-cells")
    totals = _totals(runs, hits, sums)
    value = F.col("deal_value").cast("double")
    summary = {"total_deals": F.col("rows"), "total_pipeline_value": value, "average_deal_size": F.try_divide(value, F.col("_deal_value")), "values_used": F.col("_deal_value")}

    # Only the first rows of each cell can be among the first of a run.
    best = [F.desc_nulls_last("deal_value"), F.asc("row_ord")]
    first = deals.select(*keys, "deal_code", "deal_value", "row_ord", F.row_number().over(Window.partitionBy(*keys).orderBy(*best)).alias("_place")).where("_place <= 5")
    ranked = _matches(first, kept, "close_date").withColumn("rank", F.row_number().over(Window.partitionBy("run").orderBy(*best))).where("rank <= 5")
    return [
        _section(totals, "deal_value_summary", summary),
        _section(totals, "weighted_deal_value", {"weighted_pipeline_value": F.col("weighted")}),
        _grouped(hits, "deals_by_stage", "deal_stage", "deal_count", "rows"),
        _grouped(hits, "deals_by_probability", "closure_probability", "deal_count", "rows"),
        _monthly(hits.where("month_start IS NOT NULL"), "monthly_deal_trend", "deal_count", "rows"),
        _section(ranked, "top_deals", ("deal_value",), F.col("rank"), F.col("deal_code")),
        _null_sections(totals, fields),
    ]


def revenue_reports(work_orders: DataFrame, runs: DataFrame, store) -> list[DataFrame]:
    """The sections of the revenue analysis for every run."""
    fields, money = REVENUE_CRITICAL_FIELDS, ("billed_value_excl_gst", "collected_amount")
    kept = _runs_by_labels(work_orders, runs, ORDER_FILTERS)
    hits = _matches(_cells(work_orders, [*ORDER_FILTERS.values(), "po_date"], money, fields), kept, "po_date")
    sums = ["rows", *money, *[f"_{f}" for f in fields]]
    month = F.trunc(F.col("po_date").cast("date"), "month").alias("month_start")
    hits = store(hits.groupBy("run", "sector", month).agg(*[F.sum(c).alias(c) for c in sums]), "order-cells")
    totals = _totals(runs, hits, sums)
    billed, collected = F.col(money[0]), F.col(money[1])
    summary = {
        "total_records": F.col("rows"),
        "total_billed": billed,
        "total_collected": collected,
        "total_receivable": billed - collected,
        "collection_rate": F.when(billed > 0, F.lit(100.0) * collected.cast("double") / billed.cast("double")).otherwise(F.lit(0.0)),
        "billed_values_used": F.col(f"_{money[0]}"),
        "collected_values_used": F.col(f"_{money[1]}"),
    }
    return [
        _section(totals, "revenue_summary", summary),
        _grouped(hits, "revenue_by_sector", "sector", "billed", money[0]),
        _monthly(hits.where("month_start IS NOT NULL"), "monthly_revenue_trend", "billed", money[0]),
        _null_sections(totals, fields),
    ]


def unfiltered_reports(deals: DataFrame, work_orders: DataFrame, register: DataFrame | None) -> dict[str, list[tuple]]:
    """(section, figures, label column) of the analyses that take no filters."""
    sectors = metrics.sector_performance_from(deals, work_orders)
    owners = metrics.owner_performance(deals)
    return {
        "risk_assessment": [("risk_summary", risk.risk_summary(register), None)] if register is not None else [],
        "sector_analysis": [("sector_performance", sectors, "sector"), ("sector_totals", metrics.sector_totals(sectors), None)],
        "resource_utilization": [("owner_performance", owners, "owner"), ("owner_workload", metrics.owner_workload(owners), None)],
        "operational_metrics": [("deal_cycle_time", metrics.deal_cycle_time(deals), None), ("conversion_rates", metrics.conversion_rates(deals), None)],
    }


def scheduled_reports(spark: SparkSession, requests: DataFrame, deals: DataFrame, work_orders: DataFrame, as_of, destination: str) -> DataFrame:
    """All figures of all requested reports: one row per request, section row and measure.

    ``deals`` and ``work_orders`` are cleaned tables.  ``label`` names the section's row ('' for summaries),
    ``detail`` the deal code of a top deal or the text of a warning.  Published to ``destination`` are these
    rows as ``reports``, ``invalid_requests`` (requests with a pattern that is no regular expression, which
    stop nothing and give no rows) and, if a risk assessment is requested, the whole ``risk_register``.
    """
    steps = work_folder(spark, "report-steps")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{steps}/{name}")
        return spark.read.parquet(f"{steps}/{name}")

    wanted = store(read_requests(requests), "requests")
    deals, work_orders = store(deals, "deals"), store(work_orders, "work_orders")
    invalid = store(wanted.where("NOT valid").select("request_id", "analysis", *_PATTERNS), "invalid_requests")
    if rejected := invalid.count():
        log.warning("%d requested reports have an invalid pattern; table invalid_requests lists them", rejected)
    valid = wanted.where("valid")
    runs = valid.drop("request_id").distinct()
    analyses = {r.analysis for r in runs.select("analysis").distinct().collect()}

    parts = []
    if "deal_analysis" in analyses:
        parts += deal_reports(deals, runs.where("analysis = 'deal_analysis'"), store)
    if "revenue_analysis" in analyses:
        parts += revenue_reports(work_orders, runs.where("analysis = 'revenue_analysis'"), store)
    register = store(risk.risk_register(deals, work_orders, as_of), "risk_register") if "risk_assessment" in analyses else None
    for analysis, sections in unfiltered_reports(deals, work_orders, register).items():
        if analysis in analyses:
            run = runs.where(F.col("analysis") == analysis).select("run").scalar()
            for section, figures, label in sections:
                measures = tuple(c for c in figures.columns if c != label)
                parts.append(_section(figures.withColumn("run", run), section, measures, None if label is None else F.col(label)))
    reports = valid.select("request_id", "run").limit(0).selectExpr("request_id", "'' section", "'' label", "'' measure", "0D value", "'' detail")
    if parts:
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        reports = valid.select("request_id", "run").join(rows, "run").select(*REPORT_COLUMNS)
    delivered = {"reports": reports, "invalid_requests": invalid} | ({} if register is None else {"risk_register": register})
    publish(spark, destination, delivered, as_of, listed=())
    return read_table(spark, destination, "reports")
