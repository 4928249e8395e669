"""The command-line runner lists jobs and writes a job's result as Parquet."""

from __future__ import annotations

import tempfile

from dealflow.__main__ import available_jobs, main


def test_lists_batch_and_streaming_jobs(capsys):
    assert main(["list"]) == 0
    names = set(capsys.readouterr().out.split())
    assert {"sector_performance", "filter_sector", "streaming_monthly_revenue", "snapshot_refresh"} <= names
    assert names == set(available_jobs())


def test_writes_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="dealflow-cli-") + "/sectors"
    assert main(["sector_performance", sf0001, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["sector", "pipeline_value", "deal_count", "billed_revenue", "collected_revenue", "avg_deal_size"]
    assert written.count() > 0
