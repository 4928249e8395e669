"""Jobs over a folder of landed tables, one per published query.

Each job takes a Spark session and the folder holding ``board_pages``,
``deal_items``, ``order_items`` and ``board_columns`` (Parquet, one table per
``<name>.parquet``) and returns the query's DataFrame.  Jobs that need a
moment in time use the latest fetch time of the landed items, so a job's
answer depends only on its input.  Parameters of the filter jobs are example
values; the operators take any value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators import cleaning, corrections, forecast, history, joins, landing, metrics, quality, risk
from dealflow.operators.filters import (
    apply_filters,
    filter_date_range,
    filter_owner,
    filter_probability,
    filter_sector,
    filter_status,
)
from dealflow.plans import analyses, scheduled, snapshot
from dealflow.schemas import (
    DATE_COLUMNS,
    DEAL_MAPPING,
    DEALS_BOARD,
    MONEY_COLUMNS,
    ORDER_MAPPING,
    PIPELINE_CRITICAL_FIELDS,
    REVENUE_CRITICAL_FIELDS,
    WORK_ORDERS_BOARD,
)
from dealflow.session import work_folder
from dealflow.sources import landed
from dealflow.sources.saved_responses import SAVED_RESPONSE_SCHEMA, saved_response_items, unusable_responses

EXAMPLE_FILTERS = {"sector": "energy", "status": "open|won", "date_range_start": "2024-01-01", "date_range_end": "2026-12-31"}


def _tables(spark: SparkSession, root: str) -> landed.LandedTables:
    return landed.load_landed(spark, root)


def saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The saved API responses of a folder."""
    return spark.read.schema(SAVED_RESPONSE_SCHEMA).parquet(landed.table_path(folder, "board_responses"))


def latest_fetch(t: landed.LandedTables) -> Column:
    """Latest fetch time of any landed item, as a scalar subquery."""
    both = t.deal_items.select("fetched_at").unionByName(t.order_items.select("fetched_at"))
    return both.agg(F.max("fetched_at")).scalar()


def previous_deal_fetch(t: landed.LandedTables) -> Column:
    """The deals board's last fetch time before its latest one."""
    last = t.deal_items.agg(F.max("fetched_at")).scalar()
    return t.deal_items.where(F.col("fetched_at") < last).agg(F.max("fetched_at")).scalar()


def _deals(t: landed.LandedTables) -> DataFrame:
    return cleaning.normalize_deals(t.deal_items)


def _work_orders(t: landed.LandedTables) -> DataFrame:
    return cleaning.normalize_work_orders(t.order_items)


def _written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a table in the shared folder, for jobs that read it several times."""
    path = work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _delivered(spark: SparkSession, results: Mapping[str, DataFrame], purpose: str) -> DataFrame:
    """All tables of an analysis, each written under its name to one folder; returns the first as written."""
    folder = work_folder(spark, purpose)
    for name, df in results.items():
        df.write.parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/{next(iter(results))}")


def _cells(t: landed.LandedTables, columns=None) -> DataFrame:
    return cleaning.extract_cells(t.deal_items, t.order_items, columns=columns)


# Sources --------------------------------------------------------------------


def board_items_scan(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return landed.board_items_scan(t.deal_items, t.order_items)


def board_page_errors(spark: SparkSession, root: str) -> DataFrame:
    return landed.board_page_errors(_tables(spark, root).board_pages)


def board_columns_scan(spark: SparkSession, root: str) -> DataFrame:
    return landed.board_columns_scan(_tables(spark, root).board_columns)


def fetch_run_completeness(spark: SparkSession, root: str) -> DataFrame:
    return landing.fetch_run_completeness(_tables(spark, root).board_pages)


def landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return landing.landing_reconciliation(t.board_pages, t.deal_items, t.order_items)


def column_mapping_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_mapping_check(_tables(spark, root).board_columns)


def cell_usage_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return corrections.cell_usage_profile(t.board_columns, t.deal_items, t.order_items)


def response_items(spark: SparkSession, root: str) -> DataFrame:
    """Items of the saved responses; unusable responses go to a quarantine table of their own."""
    responses = saved_responses(spark, root)
    unusable_responses(responses).write.parquet(work_folder(spark, "unusable-responses"))
    return saved_response_items(responses)


# Cleaning -------------------------------------------------------------------


def extract_cells(spark: SparkSession, root: str) -> DataFrame:
    return _cells(_tables(spark, root))


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_dates(_cells(_tables(spark, root), DATE_COLUMNS), columns=DATE_COLUMNS)


def coerce_numbers(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.coerce_numbers(_cells(_tables(spark, root), MONEY_COLUMNS), columns=MONEY_COLUMNS)


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    deal_labels = {c: DEAL_MAPPING[c] for c in ("owner_code", "client_code", "product_deal", "sector")}
    order_labels = {c: ORDER_MAPPING[c] for c in ("customer_code", "sector", "type_of_work")}
    cells = cleaning.extract_cells(t.deal_items, t.order_items, deal_labels, order_labels)
    names = t.order_items.select("page_id", "pos", "name").dropDuplicates(["page_id", "pos"]).select(
        F.lit(WORK_ORDERS_BOARD).alias("board"), landed.row_ord().alias("row_ord"), F.lit("deal_code").alias("target_column"), F.col("name").alias("value")
    )
    return cleaning.clean_text(cells.unionByName(names))


def standardize_probability(spark: SparkSession, root: str) -> DataFrame:
    cells = _cells(_tables(spark, root), ("closure_probability",))
    return cleaning.standardize_probability(cells.where(F.col("board") == DEALS_BOARD))


def normalize_deals(spark: SparkSession, root: str) -> DataFrame:
    return _deals(_tables(spark, root))


def normalize_work_orders(spark: SparkSession, root: str) -> DataFrame:
    return _work_orders(_tables(spark, root))


def add_calendar_labels(spark: SparkSession, root: str) -> DataFrame:
    deals = _deals(_tables(spark, root))
    return cleaning.add_calendar_labels(deals, "close_date").select(
        "item_id", "close_date", "date_text", "month_year", "quarter"
    )


def add_aging(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cleaning.add_aging(_deals(t), latest_fetch(t)).select("item_id", "days_between", "is_overdue")


def cleaning_rejects(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cleaning.cleaning_rejects(t.deal_items, t.order_items)


def board_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The corrections as written to a table; nothing is sent to a board."""
    t = _tables(spark, root)
    dest = work_folder(spark, "board-corrections")
    corrections.board_corrections(t.deal_items, t.order_items).write.parquet(dest)
    return spark.read.parquet(dest)


# Filters --------------------------------------------------------------------


def filter_sector_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_sector(_deals(_tables(spark, root)), "energy")


def filter_status_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_status(_deals(_tables(spark, root)), "won")


def filter_probability_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_probability(_deals(_tables(spark, root)), "high")


def filter_owner_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_owner(_deals(_tables(spark, root)), "own-01")


def filter_date_range_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_date_range(_deals(_tables(spark, root)), "2025-01-01", "2025-12-31")


def apply_filters_job(spark: SparkSession, root: str) -> DataFrame:
    return apply_filters(_deals(_tables(spark, root)), EXAMPLE_FILTERS)


# Join and history -----------------------------------------------------------


def rollup_work_orders(spark: SparkSession, root: str) -> DataFrame:
    return joins.rollup_work_orders(_work_orders(_tables(spark, root)))


def join_deals_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return joins.join_deals_orders(_deals(t), joins.rollup_work_orders(_work_orders(t)))


def orphan_work_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return joins.orphan_work_orders(_work_orders(t), _deals(t))


def orphan_rematches(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return joins.orphan_rematches(_work_orders(t), _deals(t))


def typo_rematches(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return joins.typo_rematches(_work_orders(t), _deals(t))


def orders_with_deal_version(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return history.orders_with_deal_version(_work_orders(t), t.deal_items)


def deals_as_of(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return history.deals_as_of(t.deal_items, previous_deal_fetch(t))


def deal_changes_between(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return history.deal_changes_between(t.deal_items, previous_deal_fetch(t), t.deal_items.agg(F.max("fetched_at")).scalar())


def stage_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return history.stage_transition_counts(_tables(spark, root).deal_items)


def stage_dwell_time(spark: SparkSession, root: str) -> DataFrame:
    return history.stage_dwell_time(_tables(spark, root).deal_items)


def open_value_bridge(spark: SparkSession, root: str) -> DataFrame:
    return history.open_value_bridge(_tables(spark, root).deal_items)


def owner_pipeline_by_stage(spark: SparkSession, root: str) -> DataFrame:
    return metrics.owner_pipeline_by_stage(_deals(_tables(spark, root)))


def deal_status_history(spark: SparkSession, root: str) -> DataFrame:
    return history.deal_status_history(_tables(spark, root).deal_items)


# Metrics --------------------------------------------------------------------


def revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.revenue_summary(_work_orders(_tables(spark, root)))


def revenue_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return metrics.revenue_by_sector(_work_orders(_tables(spark, root)))


def monthly_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return metrics.monthly_revenue_trend(_work_orders(_tables(spark, root)))


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return forecast.revenue_forecast(metrics.monthly_revenue_trend(_work_orders(t)), latest_fetch(t))


def quarterly_sector_revenue(spark: SparkSession, root: str) -> DataFrame:
    return metrics.quarterly_sector_revenue(_work_orders(_tables(spark, root)))


def receivables_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return metrics.receivables_by_customer(_work_orders(_tables(spark, root)))


def receivables_aging(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return metrics.receivables_aging(_work_orders(t), latest_fetch(t))


def sector_performance(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return metrics.sector_performance_from(_deals(t), _work_orders(t))


def sector_totals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.sector_totals(sector_performance(spark, root))


def owner_performance(spark: SparkSession, root: str) -> DataFrame:
    return metrics.owner_performance(_deals(_tables(spark, root)))


def owner_workload(spark: SparkSession, root: str) -> DataFrame:
    return metrics.owner_workload(owner_performance(spark, root))


def deal_cycle_time(spark: SparkSession, root: str) -> DataFrame:
    return metrics.deal_cycle_time(_deals(_tables(spark, root)))


def conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    return metrics.conversion_rates(_deals(_tables(spark, root)))


def sector_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    return metrics.sector_conversion_rates(_deals(_tables(spark, root)))


def monthly_deal_value_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return metrics.monthly_deal_value_by_sector(_deals(_tables(spark, root)))


def probability_calibration(spark: SparkSession, root: str) -> DataFrame:
    return metrics.probability_calibration(_deals(_tables(spark, root)))


def top_deals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_deals(_deals(_tables(spark, root)))


def deal_value_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.deal_value_summary(_deals(_tables(spark, root)))


def weighted_deal_value(spark: SparkSession, root: str) -> DataFrame:
    return metrics.weighted_deal_value(_deals(_tables(spark, root)))


def deals_by_stage(spark: SparkSession, root: str) -> DataFrame:
    return metrics.deals_by_stage(_deals(_tables(spark, root)))


def deals_by_probability(spark: SparkSession, root: str) -> DataFrame:
    return metrics.deals_by_probability(_deals(_tables(spark, root)))


def monthly_deal_trend(spark: SparkSession, root: str) -> DataFrame:
    return metrics.monthly_deal_trend(_deals(_tables(spark, root)))


def deal_facets(spark: SparkSession, root: str) -> DataFrame:
    return metrics.deal_facets(_deals(_tables(spark, root)))


def close_time_survival(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return metrics.close_time_survival(_deals(t), latest_fetch(t))


def deal_value_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return metrics.deal_value_quantiles_approx(_deals(_tables(spark, root)))


def cycle_time_median_approx(spark: SparkSession, root: str) -> DataFrame:
    return metrics.cycle_time_median_approx(_deals(_tables(spark, root)))


# Quality --------------------------------------------------------------------


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.duplicate_keys(_deals(t), "Deals").unionByName(quality.duplicate_keys(_work_orders(t), "Work Orders"))


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.missing_profile(_deals(t), "Deals").unionByName(quality.missing_profile(_work_orders(t), "Work Orders"))


def join_fanout(spark: SparkSession, root: str) -> DataFrame:
    return quality.join_fanout(_work_orders(_tables(spark, root)))


def critical_field_nulls(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.critical_field_nulls(_deals(t), PIPELINE_CRITICAL_FIELDS, "pipeline").unionByName(
        quality.critical_field_nulls(_work_orders(t), REVENUE_CRITICAL_FIELDS, "revenue")
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Each board is cleaned once; the checks then read only the columns they need of the written tables."""
    t = _tables(spark, root)
    return quality.quality_report(_written(spark, _deals(t), "quality-deals"), _written(spark, _work_orders(t), "quality-orders"))


# Risks ----------------------------------------------------------------------


def stalled_deals(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return risk.stalled_deals(_deals(t), latest_fetch(t))


def high_value_low_probability(spark: SparkSession, root: str) -> DataFrame:
    return risk.high_value_low_probability(_deals(_tables(spark, root)))


def high_value_low_probability_approx(spark: SparkSession, root: str) -> DataFrame:
    return risk.high_value_low_probability(_deals(_tables(spark, root)), approximate=True)


def collection_risks(spark: SparkSession, root: str) -> DataFrame:
    return risk.collection_risks(_work_orders(_tables(spark, root)))


def risk_register(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    # The percentile and the numbering each checkpoint eagerly; both read the
    # cleaned deals, which are kept only while the register is built.
    deals = _deals(t).persist()
    try:
        return risk.risk_register(deals, _work_orders(t), latest_fetch(t))
    finally:
        deals.unpersist()


def risk_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    deals = _written(spark, _deals(t), "risk-deals")
    return risk.risk_summary(risk.risk_rows(deals, _work_orders(t), latest_fetch(t)))


def owner_risk_exposure(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    deals = _written(spark, _deals(t), "risk-deals")
    return risk.owner_risk_exposure(risk.risk_rows(deals, _work_orders(t), latest_fetch(t)), deals)


def overdue_open_deals(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return risk.overdue_open_deals(_deals(t), latest_fetch(t))


# Analyses -------------------------------------------------------------------


def deal_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Headline of the deal funnel; breakdowns, trend, top deals and warnings are written beside it."""
    deals = _written(spark, _deals(_tables(spark, root)), "analysis-deals")
    return _delivered(spark, analyses.deal_analysis_of(deals), "deal-analysis")


def revenue_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Billing totals; sector split, monthly trend and warnings are written beside them."""
    work_orders = _written(spark, _work_orders(_tables(spark, root)), "analysis-orders")
    return _delivered(spark, analyses.revenue_analysis_of(work_orders), "revenue-analysis")


def risk_assessment(spark: SparkSession, root: str) -> DataFrame:
    """The risk register; its severity summary is written beside it."""
    t = _tables(spark, root)
    deals, work_orders = _written(spark, _deals(t), "analysis-deals"), _written(spark, _work_orders(t), "analysis-orders")
    return _delivered(spark, analyses.risk_assessment_of(deals, work_orders, latest_fetch(t)), "risk-assessment")


def sector_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Figures per sector; their totals are written beside them."""
    t = _tables(spark, root)
    return _delivered(spark, analyses.sector_analysis_of(_deals(t), _work_orders(t)), "sector-analysis")


def resource_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Figures per owner; the workload summary is written beside them."""
    return _delivered(spark, analyses.resource_utilization_of(_deals(_tables(spark, root))), "owner-analysis")


def operational_metrics(spark: SparkSession, root: str) -> DataFrame:
    return analyses.operational_metrics(_tables(spark, root).deal_items)


def scheduled_reports(spark: SparkSession, root: str) -> DataFrame:
    """All requested reports of the folder's ``report_requests``, each with its own filters."""
    t = _tables(spark, root)
    requests = spark.read.parquet(landed.table_path(root, "report_requests"))
    return scheduled.scheduled_reports(spark, requests, _deals(t), _work_orders(t), latest_fetch(t), work_folder(spark, "reports"))


# Loads ----------------------------------------------------------------------


def snapshot_refresh(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    dest = work_folder(spark, "snapshot")
    return snapshot.snapshot_refresh(
        spark, t.deal_items, t.order_items, dest, latest_fetch(t), board_pages=t.board_pages, board_columns=t.board_columns
    )


def refresh_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Load saved responses into cleaned tables and analyses; returns the per-sector figures."""
    return snapshot.refresh_from_responses(spark, saved_responses(spark, root), work_folder(spark, "response-load"))["sector_performance"]


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    snap = work_folder(spark, "snapshot")
    as_of = latest_fetch(t)
    snapshot.snapshot_refresh(spark, t.deal_items, t.order_items, snap, as_of, board_pages=t.board_pages)
    return snapshot.dashboard_refresh(spark, snap, work_folder(spark, "dashboard"), as_of)


def current_items_upsert(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    table = work_folder(spark, "current-items")
    snapshot.current_items_merge(spark, table, deal_items=t.deal_items)
    snapshot.current_items_merge(spark, table, order_items=t.order_items)
    return snapshot.current_items(spark, table)


def win_probability_model(spark: SparkSession, root: str) -> DataFrame:
    from dealflow.operators.model import win_probability_model as fit_and_score

    return fit_and_score(_deals(_tables(spark, root)))


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """A snapshot of what had landed by the deals board's previous fetch, brought up to date from the later rows.

    With a single fetch there is nothing later, and the snapshot holds it all.
    """
    t = _tables(spark, root)
    cut, dest = F.coalesce(previous_deal_fetch(t), latest_fetch(t)), work_folder(spark, "incremental")
    old, new = F.col("fetched_at") <= cut, F.col("fetched_at") > cut
    snapshot.snapshot_refresh(spark, t.deal_items.where(old), t.order_items.where(old), dest, cut, t.board_pages.where(old))
    return snapshot.incremental_refresh(
        spark, dest, t.deal_items.where(new), t.order_items.where(new), latest_fetch(t), new_board_pages=t.board_pages.where(new)
    )
