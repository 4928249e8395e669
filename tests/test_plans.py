"""Plan shape: built-in expressions only, bounded top-k, pruned scans and partial aggregation."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from dealflow.operators import metrics
from dealflow.operators.cleaning import normalize_deals, normalize_work_orders
from dealflow.operators.filters import apply_filters
from dealflow.sources.landed import load_landed


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cleaning_has_no_python_and_one_shuffle(spark, sf0001):
    t = load_landed(spark, sf0001)
    plan = plan_of(apply_filters(normalize_deals(t.deal_items), {"sector": "mining", "date_range_start": "2024-01-01"}))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert "txt_deal_notes" not in plan


def test_top_deals_is_bounded(spark, sf0001):
    plan = plan_of(metrics.top_deals(normalize_deals(load_landed(spark, sf0001).deal_items)))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    t = load_landed(spark, sf0001)
    plan = plan_of(metrics.revenue_summary(normalize_work_orders(t.order_items)))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("updated_at" not in line for line in scan)


def test_aggregates_combine_before_the_shuffle(spark, sf0001):
    t = load_landed(spark, sf0001)
    plan = plan_of(metrics.sector_performance_from(normalize_deals(t.deal_items), normalize_work_orders(t.order_items)))
    assert "partial_" in plan
