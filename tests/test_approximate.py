"""Approximate quantiles stay within one percent rank error of the exact ones (checked by brute force)."""

from __future__ import annotations

import numpy as np
import pytest

from dealflow.functions.dates import days_floor
from dealflow.operators import metrics, risk
from dealflow.operators.cleaning import normalize_deals
from dealflow.sources.landed import load_landed


@pytest.fixture(scope="module")
def deals(spark, sf001):
    return normalize_deals(load_landed(spark, sf001).deal_items).cache()


def band(values, p):
    lo, hi = max(0.0, p - 0.01), min(1.0, p + 0.01)
    return float(np.quantile(values, lo)), float(np.quantile(values, hi))


def test_deciles_within_band(deals):
    values = np.array([float(r.deal_value) for r in deals.where("deal_value is not null").select("deal_value").collect()])
    got = sorted((r.p, r.value) for r in metrics.deal_value_quantiles_approx(deals).collect())
    assert [p for p, _ in got] == pytest.approx([0.1 * i for i in range(1, 10)])
    for p, v in got:
        a, b = band(values, p)
        assert a - 1e-9 <= v <= b + 1e-9
    assert [v for _, v in got] == sorted(v for _, v in got)
    empty = metrics.deal_value_quantiles_approx(deals.where("false")).collect()
    assert len(empty) == 9 and all(r.value is None for r in empty)


def test_high_value_approx_rows(deals):
    values = np.array([float(r.deal_value) for r in deals.where("deal_value is not null").select("deal_value").collect()])
    low, high = band(values, 0.75)
    got = {r.row_ord for r in risk.high_value_low_probability(deals, approximate=True).collect()}
    low_rows = deals.where("closure_probability = 'Low' and deal_value is not null").select("row_ord", "deal_value").collect()
    must = {r.row_ord for r in low_rows if float(r.deal_value) > high}
    never = {r.row_ord for r in low_rows if float(r.deal_value) <= low}
    assert must <= got and not (got & never)
    threshold_free = {r.row_ord for r in low_rows} - must - never
    assert got - must <= threshold_free


def test_cycle_median_per_sector(deals):
    rows = deals.where("sector is not null and created_date is not null and close_date is not null").select(
        "sector", days_floor("created_date", "close_date").alias("cycle")).collect()
    by_sector: dict[str, list[int]] = {}
    for r in rows:
        by_sector.setdefault(r.sector, []).append(r.cycle)
    got = {r.sector: (r.deals_with_cycle_data, r.median_cycle_days) for r in metrics.cycle_time_median_approx(deals).collect()}
    assert set(got) == set(by_sector)
    for sector, cycles in by_sector.items():
        n, median = got[sector]
        assert n == len(cycles)
        a, b = float(np.quantile(cycles, 0.49)), float(np.quantile(cycles, 0.51))
        assert a - 1e-9 <= median <= b + 1e-9
