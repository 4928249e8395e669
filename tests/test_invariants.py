"""Laws that hold whatever the data: row counts, severity totals, time zone and partitioning."""

from __future__ import annotations

from dealflow.operators import joins, metrics, risk
from dealflow.operators.cleaning import normalize_deals, normalize_work_orders
from dealflow.sources.landed import load_landed
from tests.compare import assert_same_rows, rows_of


def rows(df):
    return rows_of([r.asDict() for r in df.collect()], df.columns)


def test_join_keeps_every_deal_row(spark, sf001):
    t = load_landed(spark, sf001)
    deals, orders = normalize_deals(t.deal_items), normalize_work_orders(t.order_items)
    assert joins.join_deals_orders(deals, joins.rollup_work_orders(orders)).count() == deals.count()
    orphans = joins.orphan_work_orders(orders, deals).count()
    matched = orders.join(deals.select("deal_code").distinct(), "deal_code", "left_semi").count()
    assert orphans + matched == orders.count()


def test_severities_add_up(spark, sf001):
    t = load_landed(spark, sf001)
    s = risk.risk_summary(risk.risk_register(normalize_deals(t.deal_items), normalize_work_orders(t.order_items), "2026-12-01")).first()
    assert s.high + s.medium + s.low == s.total_risks and s.low == 0


def test_results_ignore_session_zone(spark, sf0001):
    t = load_landed(spark, sf0001)
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            deals = normalize_deals(t.deal_items)
            results.append((rows(deals), rows(risk.stalled_deals(deals, "2026-12-01 00:00:00")), rows(metrics.deal_cycle_time(deals))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for other in results[1:]:
        for a, b in zip(results[0], other):
            assert_same_rows(b, a, "zone")


def test_results_ignore_partitioning(spark, sf0001):
    t = load_landed(spark, sf0001)
    base = metrics.sector_performance_from(normalize_deals(t.deal_items), normalize_work_orders(t.order_items))
    spread = metrics.sector_performance_from(
        normalize_deals(t.deal_items.repartition(37)), normalize_work_orders(t.order_items.repartition(23))
    )
    assert_same_rows(rows(spread), rows(base), "partitioning")
