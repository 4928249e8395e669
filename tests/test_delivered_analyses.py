"""Each analysis writes all of its tables and returns the first."""

from __future__ import annotations

import os

import pytest

from dealflow.plans import analyses, jobs
from tests.small_tables import AS_OF, small_deals, small_work_orders


@pytest.mark.parametrize("name", ["deal_analysis", "revenue_analysis", "risk_assessment", "sector_analysis", "resource_utilization"])
def test_all_tables_are_written(spark, sf0001, monkeypatch, name):
    folders = []

    def noted(session, purpose, make=jobs.work_folder):
        folders.append(make(session, purpose))
        return folders[-1]

    monkeypatch.setattr(jobs, "work_folder", noted)
    result = getattr(jobs, name)(spark, sf0001)
    deals, orders = small_deals(spark), small_work_orders(spark)
    inputs = {"revenue_analysis": (orders,), "risk_assessment": (deals, orders, AS_OF), "sector_analysis": (deals, orders)}
    expected = getattr(analyses, f"{name}_of")(*inputs.get(name, (deals,)))
    folder = folders[-1].removeprefix("file:")
    assert {d for d in os.listdir(folder)} == set(expected)
    for table, df in expected.items():
        assert spark.read.parquet(f"{folder}/{table}").columns == df.columns
    assert result.columns == next(iter(expected.values())).columns
