"""Every requested report equals the same analysis run alone with the request's filters."""

from __future__ import annotations

import pytest

from dealflow.operators import metrics, quality, risk
from dealflow.operators.filters import apply_filters
from dealflow.plans.scheduled import scheduled_reports
from dealflow.plans.store import read_table
from dealflow.schemas import PIPELINE_CRITICAL_FIELDS, REVENUE_CRITICAL_FIELDS
from dealflow.session import work_folder
from tests.compare import assert_same_rows, rows_of
from tests.small_tables import AS_OF, small_deals, small_work_orders

FILTERS = ("sector", "status", "owner", "probability", "date_range_start", "date_range_end")
REQUESTS = [
    (1, "deal_analysis", None, None, None, None, None, None),
    (2, "deal_analysis", "ENERGY", "", None, None, "soon", None),
    (3, "deal_analysis", None, "open|won", "o1", "high", None, None),
    (4, "deal_analysis", "no such", None, None, None, None, None),
    (5, "deal_analysis", None, None, None, None, "2025-01-31", "2025-02-05"),
    (6, "deal_analysis", "(", None, None, None, None, None),
    (7, "revenue_analysis", "mining", None, "(", "high", "2025-01-15", "2025-02-15 12:00:00"),
    (8, "revenue_analysis", None, "completed", None, None, None, None),
    (9, "revenue_analysis", None, "[", None, None, None, None),
    (10, "deal_details", "mining", "(", None, None, None, None),
    (11, None, None, None, None, None, None, None),
    (12, "risk_assessment", "(", None, None, None, None, None),
    (13, "sector_analysis", "mining", None, None, None, None, None),
    (14, "resource_utilization", None, None, None, None, None, None),
    (15, "operational_metrics", None, None, None, None, None, None),
    (16, "deal_analysis", "energy", None, None, None, None, None),
]


def alone(request, deals, orders) -> list[tuple]:
    """The sections of one request from the single operators."""
    filters = dict(zip(FILTERS, request[2:], strict=True))
    kept = apply_filters(deals, filters if request[1] == "deal_analysis" else {})
    billed = apply_filters(orders, filters)
    sectors, owners = metrics.sector_performance_from(deals, orders), metrics.owner_performance(deals)
    revenue = lambda: [
        ("revenue_summary", metrics.revenue_summary(billed), None),
        ("revenue_by_sector", metrics.revenue_by_sector(billed), "sector"),
        ("monthly_revenue_trend", metrics.monthly_revenue_trend(billed).drop("month_start"), "month_year"),
        ("critical_field_nulls", quality.critical_field_nulls(billed, REVENUE_CRITICAL_FIELDS), "field"),
    ]
    others = {
        "revenue_analysis": revenue,
        "risk_assessment": lambda: [("risk_summary", risk.risk_summary(risk.risk_rows(deals, orders, AS_OF)), None)],
        "sector_analysis": lambda: [("sector_performance", sectors, "sector"), ("sector_totals", metrics.sector_totals(sectors), None)],
        "resource_utilization": lambda: [("owner_performance", owners, "owner"), ("owner_workload", metrics.owner_workload(owners), None)],
        "operational_metrics": lambda: [("deal_cycle_time", metrics.deal_cycle_time(deals), None), ("conversion_rates", metrics.conversion_rates(deals), None)],
    }
    deal = lambda: [
        ("deal_value_summary", metrics.deal_value_summary(kept), None),
        ("weighted_deal_value", metrics.weighted_deal_value(kept), None),
        ("deals_by_stage", metrics.deals_by_stage(kept), "deal_stage"),
        ("deals_by_probability", metrics.deals_by_probability(kept), "closure_probability"),
        ("monthly_deal_trend", metrics.monthly_deal_trend(kept).drop("month_start"), "month_year"),
        ("top_deals", metrics.top_deals(kept).select("rank", "deal_code", "deal_value"), "rank"),
        ("critical_field_nulls", quality.critical_field_nulls(kept, PIPELINE_CRITICAL_FIELDS), "field"),
    ]
    out = []
    for section, figures, label in others.get(request[1], deal)():
        for row in figures.collect():
            values = row.asDict()
            name = "" if label is None else str(values.pop(label))
            detail = values.pop("deal_code", None) if section == "top_deals" else values.pop("warning", None)
            out += [(request[0], section, name, measure, None if v is None else float(v), detail) for measure, v in values.items()]
    return out


@pytest.fixture(scope="module")
def reports(spark):
    schema = "request_id long, analysis string, " + ", ".join(f"{f} string" for f in FILTERS)
    folder = work_folder(spark, "reports")
    return folder, scheduled_reports(spark, spark.createDataFrame(REQUESTS, schema), small_deals(spark), small_work_orders(spark), AS_OF, folder)


def test_each_report_equals_its_analysis_alone(spark, reports):
    deals, orders = small_deals(spark).cache(), small_work_orders(spark).cache()
    found = rows_of([r.asDict() for r in reports[1].collect()], reports[1].columns)
    expected = [row for request in REQUESTS if request[0] not in (6, 9) for row in alone(request, deals, orders)]
    assert_same_rows(found, expected, "scheduled reports")


def test_invalid_patterns_and_the_register_are_delivered(spark, reports):
    assert sorted(r.request_id for r in read_table(spark, reports[0], "invalid_requests").collect()) == [6, 9]
    assert read_table(spark, reports[0], "risk_register").count() == risk.risk_rows(small_deals(spark), small_work_orders(spark), AS_OF).count()


def test_no_requests_give_no_rows(spark):
    schema = "request_id long, analysis string, " + ", ".join(f"{f} string" for f in FILTERS)
    none = spark.createDataFrame([], schema)
    assert scheduled_reports(spark, none, small_deals(spark), small_work_orders(spark), AS_OF, work_folder(spark, "reports")).collect() == []
