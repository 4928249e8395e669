"""Cases that once lost rows or read text too leniently, each on a small hand-made table."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from dealflow.functions.cells import cell_ids, cell_value, cell_values
from dealflow.functions.dates import date_text, month_label, parse_date_text
from dealflow.operators import landing, metrics, risk
from dealflow.operators.cleaning import extract_cells, normalize_deals, normalize_work_orders
from dealflow.plans import jobs
from dealflow.schemas import DEAL_MAPPING, ITEM_SCHEMA, ORDER_MAPPING, PAGE_SCHEMA
from dealflow.session import work_folder
from dealflow.sources.landed import board_items_scan

DAY = dt.datetime(2026, 1, 5)


def item(item_id, page_id, pos, fetched=DAY, name=None, state="active", **cells):
    """One landed row; ``cells`` maps target columns to display texts."""
    mapping = {**DEAL_MAPPING, **ORDER_MAPPING}
    values = [(mapping[c], text, None, "text") for c, text in cells.items()]
    row = {"item_id": str(item_id), "page_id": page_id, "pos": pos, "fetched_at": fetched, "name": name, "state": state, "updated_at": fetched, "column_values": values}
    return tuple(row[c] for c in ITEM_SCHEMA.names)


def items(spark, *rows):
    return spark.createDataFrame(list(rows), ITEM_SCHEMA)


def test_long_pages_lose_no_item(spark):
    landed = items(spark, item(1, 5, 1000), item(1, 5, 1000), item(2, 6, 0), item(3, 5, 999))
    scan = board_items_scan(landed, landed.where("false"))
    assert sorted(r.item_id for r in scan.collect()) == ["1", "2", "3"]


def test_cells_are_narrowed_before_the_shuffle(spark):
    landed = items(spark, item(1, 5, 0, deal_value="12"), item(1, 5, 0, deal_value="12"))
    cells = extract_cells(landed, landed.where("false"), columns=["deal_value"])
    assert [(r.target_column, r.value) for r in cells.collect()] == [("deal_value", "12")]
    plan = cells._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.splitlines():
        assert not ("Aggregate" in line and "column_values" in line)


def test_only_valid_json_gives_a_date(spark):
    good = ['{"date":"2025-01-01"}', '{"x":1,"x":2,"date":"2025-01-01"}', '{"date":"2025-01-01","it\'s":"\\"\'"}', ' {"a":{"date":3},"date":"2025-01-01"}\n']
    bad = ["{'date':'2025-01-01'}", '{"date":"2025-01-01"} junk', '{"date":"2025-01-01"},1', '{"date":"2025-01-01"}]', '{"date":"2025-01-01"', '[{"date":"2025-01-01"}]', '{"a":{"date":3}}']
    values = [*good, '{"date":null}', *bad]
    rows = [([("d", "text", v, "date")],) for v in values]
    df = spark.createDataFrame(rows, "cells array<struct<id:string,text:string,value:string,type:string>>")
    got = df.select(cell_ids("cells").alias("ids"), cell_values("cells").alias("values")).select(cell_value("values", "ids", "d").alias("v")).collect()
    assert [r.v for r in got] == ["2025-01-01"] * len(good) + [None] + ["text"] * len(bad)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2025-3-4", None),
        ("2025-01-01T9:05", None),
        ("0000-01-01", None),
        ("+12025/1/1", None),
        ("1/1/0000", None),
        ("2025-01-01 10:00:00 +05:30", dt.datetime(2025, 1, 1, 10)),
        ("2025-01-01T10:00:00Z", dt.datetime(2025, 1, 1, 10)),
        ("2025-01-01T10:00:00.123456", dt.datetime(2025, 1, 1, 10, 0, 0, 123456)),
        ("2025/1/9", dt.datetime(2025, 1, 9)),
    ],
)
def test_date_forms(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_date_text("t").alias("d")).first().d == expected


def test_labels_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([("2011-12-30 00:00:00",), ("2025-03-09 02:30:00",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    try:
        for zone in ("Pacific/Apia", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = df.select(date_text("t", "yyyy-MM-dd HH:mm").alias("a"), month_label("t").alias("m")).collect()
            assert [tuple(r) for r in got] == [("2011-12-30 00:00", "Dec 2011"), ("2025-03-09 02:30", "Mar 2025")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def pages(spark, rows):
    full = [{**dict.fromkeys(PAGE_SCHEMA.names), "board": "deals", "fetched_at": DAY, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in PAGE_SCHEMA.names) for r in full], PAGE_SCHEMA)


def test_one_cursor_requested_by_many_pages(spark):
    rows = [{"page_id": 1, "fetch_id": 1, "next_cursor": "c", "item_count": 2, "board_count": 1}]
    rows += [{"page_id": 10 + i, "fetch_id": 1, "request_cursor": "c", "item_count": 1, "board_count": 1} for i in range(50)]
    run = landing.fetch_run_completeness(pages(spark, rows)).first()
    assert (run.pages_landed, run.pages_reached, run.items_reached, run.complete) == (51, 2, 3, False)


def test_incremental_load_with_a_single_fetch_keeps_its_rows(spark):
    root = work_folder(spark, "t")
    deals = items(spark, item(1, 1, 0, name="DL-1", deal_value="many"), item(2, 1, 1, name="DL-2", deal_value="5"))
    orders = items(spark, item(3, 2, 0, name="DL-1"))
    deals.write.parquet(f"{root}/deal_items.parquet")
    orders.write.parquet(f"{root}/order_items.parquet")
    pages(spark, []).write.parquet(f"{root}/board_pages.parquet")
    spark.createDataFrame([], "board string, column_id string, title string, type string").write.parquet(f"{root}/board_columns.parquet")
    counts = {r.table_name: r.row_count for r in jobs.incremental_refresh(spark, root).collect()}
    assert (counts["deals"], counts["work_orders"], counts["combined"]) == (2, 1, 2)


def counted(df):
    """``df`` and a counter of the rows that plans over it have computed."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def see(row):
        seen.add(1)
        return row

    return df.sparkSession.createDataFrame(df.rdd.map(see), df.schema), seen


@pytest.mark.parametrize("n", [1, 2, 6, 7, 50, 200])
def test_approximate_quantiles_interpolate_at_any_size(spark, n):
    deals = spark.range(1, n + 1).select(F.col("id").cast("decimal(18,4)").alias("deal_value"))
    got = {r.p: r.value for r in metrics.deal_value_quantiles_approx(deals).collect()}
    assert all(value == pytest.approx(1 + (n - 1) * p) for p, value in got.items())


def test_risk_counts_by_hand(spark):
    deals = normalize_deals(
        items(
            spark,
            item(1, 1, 0, name="DL-1", deal_status="Open", created_date="2025-01-01", owner_code="A"),
            item(2, 1, 1, name="DL-1", deal_status="Won", owner_code="B"),
            item(3, 1, 2, name="DL-1", deal_status="Won", owner_code="B"),
        )
    )
    orders = normalize_work_orders(items(spark, *[item(10 + i, 2, i, name="DL-1", billed_value_excl_gst="5", collected_amount="0") for i in range(4)]))
    rows = risk.risk_rows(deals, orders, DAY)
    assert tuple(risk.risk_summary(rows).first()) == (5, 4, 1, 0)
    assert "Sort" not in risk.risk_summary(risk.risk_rows(deals, orders, DAY, approximate=True))._jdf.queryExecution().optimizedPlan().toString()
    exposure = [tuple(r) for r in risk.owner_risk_exposure(rows, deals).select("owner", "stalled_deals", "collection_risks", "total_risks").collect()]
    assert exposure == [("A", 1, 4, 5), ("B", 0, 4, 4)]
