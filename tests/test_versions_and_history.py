"""Current versions, rebuilds as of a moment, changes and status history from landed items."""

from __future__ import annotations

import datetime as dt

import pytest

from dealflow.operators.cleaning import normalize_deals
from dealflow.operators.history import deal_changes_between, deal_status_history, deals_as_of
from dealflow.sources.landed import board_items_scan
from tests.landed_items import item_row, items_frame

T1, T2, T3 = "2026-09-07 02:00:00", "2026-10-05 02:00:00", "2026-11-02 02:00:00"


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        # item 1: three refreshes; the last changes status and value
        item_row("1", 100, 0, T1, "DL-1", values={"deal_status": "Open", "deal_value": "100"}),
        item_row("1", 200, 0, T2, "DL-1", values={"deal_status": "Open", "deal_value": "100"}),
        item_row("1", 300, 5, T3, "DL-1", values={"deal_status": "Won", "deal_value": "150"}),
        # item 2: archived in the last refresh, then a late copy of an older version lands
        item_row("2", 100, 1, T1, "DL-2", values={"deal_status": "Open"}),
        item_row("2", 300, 6, T3, "DL-2", state="archived", values={"deal_status": "Open"}),
        item_row("2", 200, 1, T2, "DL-2", values={"deal_status": "Lost"}),
        # item 3: appears only in the second refresh, landed twice (identical copies)
        item_row("3", 200, 2, T2, "DL-3", values={"deal_status": ""}),
        item_row("3", 200, 2, T2, "DL-3", values={"deal_status": ""}),
        # item 4: one fetch split over two pages; the larger page wins
        item_row("4", 300, 7, T3, "DL-4", values={"deal_status": "Open"}),
        item_row("4", 301, 0, T3, "DL-4", values={"deal_status": "On Hold"}),
        # item 5: deleted in the second refresh, active again in the third
        item_row("5", 100, 2, T1, " dl-5 ", values={"deal_status": "Open"}),
        item_row("5", 200, 3, T2, " dl-5 ", state="deleted", values={"deal_status": "Open"}),
        item_row("5", 300, 8, T3, " dl-5 ", values={"deal_status": "Open"}),
    ]
    return items_frame(spark, rows)


def test_current_versions(items):
    got = {r.item_id: (r.row_ord, r.deal_status, r.deal_code) for r in normalize_deals(items).collect()}
    assert got == {
        "1": (300005, "Won", "DL-1"),
        "3": (200002, None, "DL-3"),
        "4": (301000, "On Hold", "DL-4"),
        "5": (300008, "Open", " dl-5 "),
    }


def test_as_of_and_changes(items):
    before = {r.item_id: r.deal_status for r in deals_as_of(items, T2).collect()}
    assert before == {"1": "Open", "2": "Lost", "3": None}
    assert deals_as_of(items, "2026-01-01").count() == 0
    assert {r.item_id for r in deals_as_of(items, "2030-01-01").collect()} == {r.item_id for r in normalize_deals(items).collect()}
    changes = {r.item_id: (r.change_type, r.status_before, r.status_after, r.value_before, r.value_after)
               for r in deal_changes_between(items, T2, T3).collect()}
    assert changes["1"][0] == "changed" and changes["1"][1:3] == ("Open", "Won")
    assert float(changes["1"][3]) == 100.0 and float(changes["1"][4]) == 150.0
    assert changes["2"][0] == "removed"
    assert changes["4"][0] == "added" and changes["5"][0] == "added"
    assert "3" not in changes


def test_status_history(items):
    rows = sorted((r.item_id, r.valid_from, r.status, r.valid_to, r.is_current) for r in deal_status_history(items).collect())
    d = dt.datetime.fromisoformat
    assert [r for r in rows if r[0] == "1"] == [("1", d(T1), "Open", d(T3), False), ("1", d(T3), "Won", None, True)]
    assert [r for r in rows if r[0] == "2"] == [
        ("2", d(T1), "Open", d(T2), False), ("2", d(T2), "Lost", d(T3), False), ("2", d(T3), "Open", None, True)]
    assert [r for r in rows if r[0] == "3"] == [("3", d(T2), None, None, True)]
    assert [r for r in rows if r[0] == "4"] == [("4", d(T3), "On Hold", None, True)]
    assert [r for r in rows if r[0] == "5"] == [("5", d(T1), "Open", None, True)]


def test_scan_drops_landed_copies(items):
    scan = board_items_scan(items, items.where("false"))
    assert scan.count() == 12
    assert scan.select("row_ord").distinct().count() == 12


def test_stage_transitions(spark):
    from dealflow.operators.history import stage_transition_counts
    rows = [
        item_row("1", 100, 0, T1, "DL-1", values={"deal_stage": "Lead"}),
        item_row("1", 200, 0, T2, "DL-1", values={"deal_stage": "Demo"}),
        item_row("1", 200, 0, T2, "DL-1", values={"deal_stage": "Demo"}),
        item_row("1", 300, 0, T3, "DL-1", values={"deal_stage": "Final"}),
        item_row("2", 100, 1, T1, "DL-2", values={"deal_stage": "Lead"}),
        item_row("2", 300, 1, T3, "DL-2", values={"deal_stage": "Demo"}),
        item_row("2", 200, 1, T2, "DL-2", values={"deal_stage": "Lead"}),
        item_row("3", 100, 2, T1, "DL-3", values={}),
        item_row("3", 200, 2, T2, "DL-3", values={"deal_stage": "Lead"}),
        item_row("4", 300, 3, T3, "DL-4", values={"deal_stage": "Lead"}),
    ]
    got = {(r.from_stage, r.to_stage): r.moves for r in stage_transition_counts(items_frame(spark, rows)).collect()}
    assert got == {("Lead", "Demo"): 2, ("Demo", "Final"): 1, (None, "Lead"): 1}
