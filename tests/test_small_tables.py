"""Filters, join, metrics, risks and quality on small hand-worked tables."""

from __future__ import annotations

import datetime as dt

import pytest

from dealflow.operators import joins, metrics, quality, risk
from dealflow.operators.filters import apply_filters, filter_date_range, filter_owner, filter_probability, filter_sector, filter_status
from tests.small_tables import AS_OF, small_deals, small_work_orders


@pytest.fixture(scope="module")
def deals(spark):
    return small_deals(spark)


@pytest.fixture(scope="module")
def orders(spark):
    return small_work_orders(spark)


def ords(df):
    return sorted(r.row_ord for r in df.select("row_ord").collect())


def test_filters(deals, orders):
    assert ords(filter_sector(deals, "energy")) == [3, 4, 5]
    assert ords(filter_sector(deals, "ENERGY")) == [3, 4, 5]
    assert ords(filter_sector(deals, "")) == [1, 2, 3, 4, 5, 6]
    assert ords(filter_status(deals, "open")) == [1, 2, 5]
    assert ords(filter_probability(deals, "low")) == [3, 6]
    assert ords(filter_probability(deals, "med")) == []
    assert ords(filter_owner(deals, "o")) == [1, 2, 3, 4, 6]
    assert ords(filter_date_range(deals, "2025-01-31", "2025-02-05")) == [3, 4]
    assert ords(filter_date_range(deals, "not a date", None)) == [1, 2, 3, 4, 5, 6]
    assert ords(filter_status(orders, "complete")) == [2, 3]
    assert ords(filter_date_range(orders, None, "2025-02-15")) == [1, 2]
    assert ords(apply_filters(deals, {"sector": "mining", "status": "open", "unknown_key": "x"})) == [1, 2]
    assert ords(apply_filters(deals, {"status": "open", "sector": "mining"})) == [1, 2]
    assert ords(apply_filters(deals, {"probability": "", "owner": None})) == [1, 2, 3, 4, 5, 6]


def test_rollup_and_join(deals, orders):
    rolled = {r.deal_code: r for r in joins.rollup_work_orders(orders).collect()}
    assert set(rolled) == {"D1", "D3", "D9", "D2"}
    assert rolled["D1"].billed_value_excl_gst == 800.0 and rolled["D1"].collected_amount == 300.0
    assert rolled["D1"].execution_status == "Completed"
    assert rolled["D1"].po_date == dt.datetime(2025, 1, 15)
    assert rolled["D2"].billed_value_excl_gst == 0.0
    combined = joins.join_deals_orders(deals, joins.rollup_work_orders(orders))
    rows = {r.row_ord: r for r in combined.collect()}
    assert len(rows) == 6
    assert rows[3].billed_value_excl_gst == 1000.0 and rows[4].billed_value_excl_gst == 1000.0
    assert rows[5].item_id_order is None and rows[6].item_id_order is None
    assert "D9" not in {r.deal_code for r in rows.values()}


def test_pipeline_metrics(deals):
    s = metrics.deal_value_summary(deals).first()
    assert (s.total_deals, s.total_pipeline_value, s.average_deal_size, s.values_used) == (6, 16500.0, 4125.0, 4)
    assert metrics.weighted_deal_value(deals).first().weighted_pipeline_value == pytest.approx(4400.0)
    assert {(r.deal_stage, r.deal_count) for r in metrics.deals_by_stage(deals).collect()} == {("Final", 3), ("Lead", 2)}
    probs = {r.closure_probability: r.deal_count for r in metrics.deals_by_probability(deals).collect()}
    assert probs == {"Low": 2, "High": 1, "Medium": 1, "Unknown": 1, "Very High": 1}
    months = [(r.month_year, r.deal_count) for r in metrics.monthly_deal_trend(deals).collect()]
    assert months == [("Jan 2025", 1), ("Feb 2025", 1), ("Apr 2025", 1)]
    top = [r.deal_code for r in metrics.top_deals(deals).collect()]
    assert top == ["D3", "D4", "D2", "D1", "D3"]


def test_revenue_metrics(orders):
    r = metrics.revenue_summary(orders).first()
    assert (r.total_records, r.total_billed, r.total_collected, r.total_receivable, r.collection_rate) == (5, 2000.0, 400.0, 1600.0, 20.0)
    assert (r.billed_values_used, r.collected_values_used) == (4, 3)
    assert {(x.sector, x.billed) for x in metrics.revenue_by_sector(orders).collect()} == {("Energy", 1000.0), ("Mining", 800.0)}
    months = [(x.month_year, x.billed) for x in metrics.monthly_revenue_trend(orders).collect()]
    assert months == [("Jan 2025", 500.0), ("Feb 2025", 1300.0), ("Apr 2025", 0.0)]


def test_revenue_rate_example(spark):
    from tests.small_tables import ORDERS_TYPES, typed_frame
    from dealflow.schemas import WORK_ORDERS_COLUMNS
    from decimal import Decimal
    df = typed_frame(spark, [{"row_ord": 1, "billed_value_excl_gst": Decimal(2500000), "collected_amount": Decimal(1800000)}],
                     WORK_ORDERS_COLUMNS, ORDERS_TYPES)
    r = metrics.revenue_summary(df).first()
    assert (r.collection_rate, r.total_receivable) == (72.0, 700000.0)
    zero = typed_frame(spark, [{"row_ord": 1, "billed_value_excl_gst": Decimal(0), "collected_amount": Decimal(5)}],
                       WORK_ORDERS_COLUMNS, ORDERS_TYPES)
    z = metrics.revenue_summary(zero).first()
    assert (z.collection_rate, z.total_receivable) == (0.0, -5.0)
    empty = metrics.revenue_summary(df.where("false")).first()
    assert (empty.total_records, empty.total_billed, empty.collection_rate) == (0, 0.0, 0.0)


def test_sector_owner_operations(deals, orders):
    combined = joins.join_deals_orders(deals, joins.rollup_work_orders(orders))
    expected = {
        "Energy": (9000.0, 2, 2000.0, 0.0, 4500.0),
        "Mining": (3500.0, 2, 800.0, 300.0, 1750.0),
        "Renewable Energy": (4000.0, 1, 0.0, 0.0, 4000.0),
    }
    for perf in (metrics.sector_performance(combined), metrics.sector_performance_from(deals, orders)):
        got = {r.sector: (r.pipeline_value, r.deal_count, r.billed_revenue, r.collected_revenue, r.avg_deal_size) for r in perf.collect()}
        assert got == expected
    t = metrics.sector_totals(metrics.sector_performance(combined)).first()
    assert (t.sectors_analyzed, t.total_pipeline, t.total_revenue) == (3, 16500.0, 2800.0)
    owners = {r.owner: (r.total_value, r.avg_deal_size, r.deal_count) for r in metrics.owner_performance(deals).collect()}
    assert owners == {"O2": (9000.0, 9000.0, 2), "O1": (3500.0, 1750.0, 2), "O3": (0.0, None, 1)}
    w = metrics.owner_workload(metrics.owner_performance(deals)).first()
    assert w.total_owners == 3 and w.avg_deals_per_owner == pytest.approx(5 / 3)
    c = metrics.deal_cycle_time(deals).first()
    assert (c.avg_cycle_days, c.median_cycle_days, c.deals_with_cycle_data) == (pytest.approx(115 / 3), 30.0, 3)
    conv = metrics.conversion_rates(deals).first()
    assert (conv.total_deals, conv.won_deals, conv.lost_deals) == (6, 1, 1)
    assert conv.conversion_rate == pytest.approx(100 / 6) and conv.loss_rate == pytest.approx(100 / 6)


def test_empty_summaries(deals):
    none = deals.where("false")
    s = metrics.deal_value_summary(none).first()
    assert (s.total_deals, s.total_pipeline_value, s.average_deal_size, s.values_used) == (0, 0.0, None, 0)
    assert metrics.conversion_rates(none).first().conversion_rate == 0.0
    c = metrics.deal_cycle_time(none).first()
    assert (c.avg_cycle_days, c.median_cycle_days, c.deals_with_cycle_data) == (None, None, 0)
    assert metrics.deals_by_stage(none).count() == 0
    w = metrics.owner_workload(metrics.owner_performance(none)).first()
    assert (w.total_owners, w.avg_deals_per_owner) == (0, None)


def test_risks(deals, orders):
    stalled = risk.stalled_deals(deals, AS_OF).collect()
    assert [(r.id, r.message) for r in stalled] == [("D1", "Deal open for 91 days in stage 'Lead'")]
    thr = risk.deal_value_threshold(deals).first().threshold
    assert thr == pytest.approx(5250.0)
    high = risk.high_value_low_probability(deals).collect()
    assert [(r.id, r.message) for r in high] == [("D3", "High value deal (9,000) with Low probability")]
    coll = risk.collection_risks(orders).collect()
    assert [(r.row_ord, r.id, r.message) for r in coll] == [(1, "D1", "Billed 500 but 0 collected")]
    register = risk.risk_register(deals, orders, AS_OF)
    rows = register.collect()
    assert [(r.seq, r.risk_type) for r in rows] == [(1, "Stalled Deal"), (2, "High Value Risk"), (3, "Collection Risk")]
    s = risk.risk_summary(register).first()
    assert (s.total_risks, s.high, s.medium, s.low) == (3, 2, 1, 0)
    exposure = {r.owner: (r.stalled_deals, r.high_value_risks, r.collection_risks, r.total_risks)
                for r in risk.owner_risk_exposure(register, deals).collect()}
    assert exposure == {"O1": (1, 0, 1, 2), "O2": (0, 1, 0, 1)}
    overdue = risk.overdue_open_deals(deals, AS_OF).collect()
    assert overdue == []


def test_quality_on_small_tables(deals, orders):
    dups = quality.duplicate_keys(deals, "Deals").collect()
    assert [(r.issue_count, r.affected_values, r.severity) for r in dups] == [(2, "D3", "Medium")]
    fan = quality.join_fanout(orders).collect()
    assert [(r.issue_count, r.message) for r in fan] == [(1, "1 deals have multiple work orders")]
    report = quality.quality_report(deals, orders).collect()
    assert report[0].severity_rank == 1
    msgs = {r.message for r in report}
    assert "Deals → Duplicates in `deal_code`: 2 rows (e.g., D3)" in msgs
    assert "Join → 1 deals have multiple work orders" in msgs
    assert "Deals → `deal_value`: 33.33% missing (2 records)" in msgs
    ranks = [(r.severity_rank, r.seq) for r in report]
    assert ranks == sorted(ranks)


def test_receivables_aging(orders):
    got = {r.aging_bucket: (r.bucket_order, r.work_orders, r.billed, r.collected, r.receivable)
           for r in metrics.receivables_aging(orders, "2025-03-01 00:00:00").collect()}
    assert got == {
        "0-30": (1, 2, 1300.0, 300.0, 1000.0),
        "31-60": (2, 1, 500.0, 0.0, 500.0),
        "future": (0, 1, 0.0, 0.0, 0.0),
        "no PO date": (6, 1, 200.0, 100.0, 100.0),
    }
