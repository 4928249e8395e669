"""The six analyses, each from landed items to a dict of named DataFrames.

Each analysis cleans the boards it needs, applies the optional filters and
returns lazy DataFrames; nothing runs until the caller acts on them.  When a
caller needs several results of one analysis, persisting the cleaned table
(or reading it from a snapshot) avoids cleaning it once per result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from dealflow.operators import metrics, quality, risk
from dealflow.operators.cleaning import normalize_deals, normalize_work_orders
from dealflow.operators.filters import apply_filters
from dealflow.schemas import DEAL_MAPPING, ORDER_MAPPING, PIPELINE_CRITICAL_FIELDS, REVENUE_CRITICAL_FIELDS


def deal_analysis_of(deals: DataFrame, filters: Mapping[str, str] | None = None, top_k: int = 5) -> dict[str, DataFrame]:
    """Pipeline figures of a cleaned deals table after ``filters``."""
    kept = apply_filters(deals, filters)
    return {
        "summary": metrics.pipeline_headline(kept),
        "deals_by_stage": metrics.deals_by_stage(kept),
        "deals_by_probability": metrics.deals_by_probability(kept),
        "monthly_deal_trend": metrics.monthly_deal_trend(kept),
        "top_deals": metrics.top_deals(kept, top_k),
        "critical_field_nulls": quality.critical_field_nulls(kept, PIPELINE_CRITICAL_FIELDS, "pipeline"),
    }


def deal_analysis(
    deal_items: DataFrame, filters: Mapping[str, str] | None = None, mapping: Mapping[str, str] = DEAL_MAPPING
) -> dict[str, DataFrame]:
    """The deal-funnel analysis from landed deal items.

    ``summary`` holds total_deals, total_value, average_deal_size,
    values_used and weighted_value; breakdowns, trend, top deals and
    data warnings come with it.
    """
    return deal_analysis_of(normalize_deals(deal_items, mapping), filters)


def revenue_analysis_of(work_orders: DataFrame, filters: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Revenue figures of a cleaned work-orders table after the filters that apply to it."""
    kept = apply_filters(work_orders, filters)
    return {
        "summary": metrics.revenue_summary(kept),
        "revenue_by_sector": metrics.revenue_by_sector(kept),
        "monthly_revenue_trend": metrics.monthly_revenue_trend(kept),
        "critical_field_nulls": quality.critical_field_nulls(kept, REVENUE_CRITICAL_FIELDS, "revenue"),
    }


def revenue_analysis(
    order_items: DataFrame, filters: Mapping[str, str] | None = None, mapping: Mapping[str, str] = ORDER_MAPPING
) -> dict[str, DataFrame]:
    """The revenue analysis from landed work-order items (sector, status and date filters apply)."""
    return revenue_analysis_of(normalize_work_orders(order_items, mapping), filters)


def risk_assessment_of(deals: DataFrame, work_orders: DataFrame, as_of, **kwargs) -> dict[str, DataFrame]:
    """Risk register and severity summary of cleaned tables."""
    register = risk.risk_register(deals, work_orders, as_of, **kwargs)
    return {"risk_register": register, "risk_summary": risk.risk_summary(register)}


def risk_assessment(
    deal_items: DataFrame,
    order_items: DataFrame,
    as_of,
    deal_mapping: Mapping[str, str] = DEAL_MAPPING,
    order_mapping: Mapping[str, str] = ORDER_MAPPING,
    **kwargs,
) -> dict[str, DataFrame]:
    """The risk job from landed items of both boards; no filters apply."""
    return risk_assessment_of(
        normalize_deals(deal_items, deal_mapping), normalize_work_orders(order_items, order_mapping), as_of, **kwargs
    )


def sector_analysis_of(
    deals: DataFrame, work_orders: DataFrame, filters: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Per-sector figures of the rolled-up join, and their totals; filters apply before the join."""
    performance = metrics.sector_performance_from(apply_filters(deals, filters), apply_filters(work_orders, filters))
    return {"sector_performance": performance, "sector_totals": metrics.sector_totals(performance)}


def sector_analysis(
    deal_items: DataFrame,
    order_items: DataFrame,
    filters: Mapping[str, str] | None = None,
    deal_mapping: Mapping[str, str] = DEAL_MAPPING,
    order_mapping: Mapping[str, str] = ORDER_MAPPING,
) -> dict[str, DataFrame]:
    """The sector job from landed items of both boards."""
    return sector_analysis_of(
        normalize_deals(deal_items, deal_mapping), normalize_work_orders(order_items, order_mapping), filters
    )


def resource_utilization_of(deals: DataFrame) -> dict[str, DataFrame]:
    """Per-owner figures and the workload summary of a cleaned deals table."""
    performance = metrics.owner_performance(deals)
    return {"owner_performance": performance, "owner_workload": metrics.owner_workload(performance)}


def resource_utilization(deal_items: DataFrame, mapping: Mapping[str, str] = DEAL_MAPPING) -> dict[str, DataFrame]:
    """The owner-workload job from landed deal items; no filters apply."""
    return resource_utilization_of(normalize_deals(deal_items, mapping))


def operational_metrics(deal_items: DataFrame, mapping: Mapping[str, str] = DEAL_MAPPING) -> DataFrame:
    """Cycle time and win and loss rates in one row, from landed deal items."""
    return metrics.operational_metrics(normalize_deals(deal_items, mapping))
