"""Landed JSON responses: an exact round trip of landed items, and failed responses."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from dealflow.sources.landed import load_landed
from dealflow.sources.responses import read_responses, response_columns, response_errors, response_items
from tests.compare import assert_same_rows, rows_of


def write_pages(items, root, board):
    """Write one JSON response per landed page, items in position order."""
    pages = items.dropDuplicates(["page_id", "pos"]).groupBy("page_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.struct(
            F.col("item_id").alias("id"), "name", "state", F.col("updated_at").cast("string").alias("updated_at"), "column_values"
        ).alias("item")))).alias("items")
    )
    body = F.to_json(F.struct(F.struct(F.array(F.struct(F.struct(
        F.lit(None).cast("string").alias("cursor"), F.transform("items", lambda x: x["item"]).alias("items")
    ).alias("items_page"))).alias("boards")).alias("data")))
    pages.select(F.lit(board).alias("board"), F.col("page_id").alias("page"), body.alias("value")).write.partitionBy(
        "board", "page"
    ).text(root)


def test_items_round_trip(spark, sf0001):
    t = load_landed(spark, sf0001)
    root = tempfile.mkdtemp(prefix="dealflow-responses-") + "/landed"
    write_pages(t.deal_items, root, "deals")
    got = response_items(read_responses(spark, root), "deals").select("row_ord", "item_id", "name", "state", "column_values")
    want = t.deal_items.dropDuplicates(["page_id", "pos"]).select(
        (F.col("page_id") * 1000 + F.col("pos")).alias("row_ord"), "item_id", "name", "state", "column_values"
    )
    cols = ["row_ord", "item_id", "name", "state", "column_values"]
    assert_same_rows(rows_of([r.asDict() for r in got.collect()], cols), rows_of([r.asDict() for r in want.collect()], cols), "items")


def test_failed_responses_and_catalogue(spark):
    root = tempfile.mkdtemp(prefix="dealflow-responses-bad-")
    files = {
        # Error, board-less, truncated and catalogue responses below are made up for the test.
        "board=deals/page=1/r.json": '{"errors": [{"message": "Query cost over budget"}, {"message": "Too many requests"}]}',
        "board=deals/page=2/r.json": '{"data": {"boards": []}}',
        "board=work_orders/page=1/r.json": '{"data": {"boards": [{"items_page": {"cursor": "MSw9f2c", "items": [{"id": "1", "name": "DL-',
        "board=work_orders/page=2/r.json": '{"data": {"boards": [{"items_page": {"cursor": null, "items": [{"id": "7", "name": "DL-7", "column_values": []}]}}]}}',
        "board=deals/page=0/r.json": '{"data": {"boards": [{"columns": [{"id": "name", "title": "Deal code", "type": "name"}, {"id": "dt_close", "title": "Close date", "type": "date"}]}]}}',
    }
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(text)
    responses = read_responses(spark, root)
    errors = {(r.board, r.page): (r.problem, r.message, r.severity) for r in response_errors(responses).collect()}
    assert errors == {
        ("deals", 1): ("errors", "Query cost over budget, Too many requests", "error"),
        ("deals", 2): ("no_board", None, "warning"),
        ("work_orders", 1): ("corrupt", None, "error"),
    }
    items = response_items(responses).collect()
    assert [(r.board, r.row_ord, r.item_id, r.name) for r in items] == [("work_orders", 2000, "7", "DL-7")]
    cols = sorted(tuple(r) for r in response_columns(responses).collect())
    assert cols == [("deals", "dt_close", "Close date", "date"), ("deals", "name", "Deal code", "name")]
