"""Cursor-chain completeness and landing reconciliation on built pages."""

from __future__ import annotations

import datetime as dt

from dealflow.operators.landing import fetch_run_completeness, landing_reconciliation
from dealflow.schemas import PAGE_SCHEMA
from dealflow.sources.landed import board_page_errors
from tests.landed_items import item_row, items_frame

T = dt.datetime(2026, 9, 7, 2, 0)


def page(page_id, fetch_id, req, nxt, item_count=2, board="deals", errors=None, corrupt=None, board_count=1):
    return (page_id, fetch_id, board, 1, T, req, nxt, board_count, item_count, errors, corrupt)


def pages(spark):
    rows = [
        # run 1: three pages, complete
        page(11, 1, None, "a", 2), page(12, 1, "a", "b", 2), page(13, 1, "b", None, 1),
        # run 2: stopped; the cursor of its last landed page was never landed
        page(21, 2, None, "c", 2), page(22, 2, "c", "d", 2),
        # run 3: one failed page with errors (made up for the test)
        page(31, 3, None, None, None, errors=["Query cost over budget", "Too many requests"], board_count=None),
        # run 4: no start page
        page(41, 4, "x", None, 1),
        # run 5: a stray page that the chain never reaches
        page(51, 5, None, None, 1), page(52, 5, "zz", None, 1),
        # run 6: two pages requested with the same cursor; the smaller id is followed
        page(61, 6, None, "e", 2), page(63, 6, "e", None, 2), page(62, 6, "e", None, 2),
        # run 7: a cursor cycle
        page(71, 7, None, "f", 1), page(72, 7, "f", "g", 1), page(73, 7, "g", "f", 1),
        # run 8: an unparseable body (made up) and a board-less response
        page(81, 8, None, None, None, corrupt='{"data":{"boards":[{', board_count=None),
        page(91, 9, None, None, 0, board_count=0, board="work_orders"),
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_run_completeness(spark):
    got = {r.fetch_id: (r.pages_landed, r.pages_reached, r.items_reached, r.chain_ends, r.failed, r.complete)
           for r in fetch_run_completeness(pages(spark)).collect()}
    assert got[1] == (3, 3, 5, True, False, True)
    assert got[2] == (2, 2, 4, False, False, False)
    assert got[3] == (1, 1, 0, True, True, False)
    assert got[4] == (1, 0, 0, False, False, False)
    assert got[5] == (2, 1, 1, True, False, False)
    assert got[6] == (3, 2, 4, True, False, False)
    assert got[7] == (3, 3, 3, False, False, False)
    assert got[8][4] is True and got[9][4] is True


def test_page_errors(spark):
    got = {r.page_id: (r.problem, r.message, r.severity) for r in board_page_errors(pages(spark)).collect()}
    assert got == {
        31: ("errors", "Query cost over budget, Too many requests", "error"),
        81: ("corrupt", None, "error"),
        91: ("no_board", None, "warning"),
    }


def test_reconciliation(spark):
    items = items_frame(spark, [
        item_row("1", 11, 0, "2026-09-07 02:00:00", "A"), item_row("2", 11, 1, "2026-09-07 02:00:00", "B"),
        item_row("2", 11, 1, "2026-09-07 02:00:00", "B"),
        item_row("3", 12, 0, "2026-09-07 02:00:00", "C"),
        item_row("4", 13, 0, "2026-09-07 02:00:00", "D"), item_row("5", 13, 1, "2026-09-07 02:00:00", "E"),
        item_row("6", 999, 0, "2026-09-07 02:00:00", "F"),
    ])
    got = {r.page_id: (r.board, r.fetch_id, r.item_count, r.positions_landed, r.status)
           for r in landing_reconciliation(pages(spark), items, items.where("false")).collect()}
    assert got[12] == ("deals", 1, 2, 1, "short")
    assert got[13] == ("deals", 1, 1, 2, "excess")
    assert got[999] == ("deals", None, None, 1, "no_page")
    assert 11 not in got and 31 not in got
