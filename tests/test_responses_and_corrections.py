"""Saved responses, cell corrections, stage stays and the revenue forecast on small worked tables."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from dealflow.operators import corrections, forecast, history
from dealflow.schemas import ITEM_SCHEMA
from dealflow.sources.saved_responses import SAVED_RESPONSE_SCHEMA, saved_response_items, unusable_responses
from tests.landed_items import item_row, items_frame


def body(*items):
    """A made-up response body."""
    cells = [
        {"id": i, "name": n, "column_values": [{"id": c, "text": t, "value": None, "type": "status"} for c, t in values.items()], "url": "x"}
        for i, n, values in items
    ]
    return json.dumps({"data": {"boards": [{"items_page": {"cursor": None, "items": cells}}]}, "account_id": 1})


def responses(spark, *rows):
    at = dt.datetime(2026, 9, 7)
    return spark.createDataFrame([(i, board, at + dt.timedelta(days=i), text) for i, board, text in rows], SAVED_RESPONSE_SCHEMA)


def test_unusable_responses_are_set_aside_with_their_problem(spark):
    good = body(("1", "DL-é", {}))
    # Broken and failed bodies are made up for the test.
    bad = {
        "corrupt": [None, "", "  ", "<html>", good[:-9], good + " junk", good + "]", good + "}", good + "," + good, f"[{good}]", "7", good.replace('"', "'")],
        "errors": ['{"errors": null}', '{"errors": [], ' + good[1:]],
        "no_board": ["{}", '{"data": null}', '{"data": {"boards": []}}', '{"data": {"boards": null}}'],
    }
    rows = [(problem, text) for problem, texts in bad.items() for text in texts]
    repeated = good.replace('"account_id": 1', '"account_id": 1, "account_id": 2')
    df = responses(spark, (1000, "deals", good), (1001, "deals", repeated), *[(i, "deals", text) for i, (_, text) in enumerate(rows)])
    assert {r.response_id: r.problem for r in unusable_responses(df).collect()} == {i: p for i, (p, _) in enumerate(rows)}
    assert [(r.response_id, r.pos, r.item_id, r.name) for r in saved_response_items(df).collect()] == [(1000, 0, "1", "DL-é"), (1001, 0, "1", "DL-é")]


def test_corrections_are_complete_after_one_pass(spark):
    values = {"close_date": "45909", "deal_value": " 1.5e3 ", "closure_probability": "MED", "sector": " Mining", "owner_code": "O-1", "client_code": " ", "created_date": "TBD"}
    deals = items_frame(spark, [item_row("1", 1, 0, "2026-09-07", " DL-1", values=values)])
    orders = items_frame(spark, [item_row("2", 1, 0, "2026-09-07", " DL-1 ", cells=[("num_billed", ".50", None, "numbers")])])
    found = {(r.board, r.item_id, r.column_id): (r.old_text, r.new_text) for r in corrections.board_corrections(deals, orders).collect()}
    assert found == {
        ("deals", "1", "dt_close"): ("45909", "2025-09-09"),
        ("deals", "1", "num_deal_value"): (" 1.5e3 ", "1500"),
        ("deals", "1", "lbl_probability"): ("MED", "Medium"),
        ("deals", "1", "lbl_deal_sector"): (" Mining", "Mining"),
        ("work_orders", "2", "name"): (" DL-1 ", "DL-1"),
        ("work_orders", "2", "num_billed"): (".50", "0.5"),
    }
    fixed = values | {"close_date": "2025-09-09", "deal_value": "1500", "closure_probability": "Medium", "sector": "Mining"}
    deals = items_frame(spark, [item_row("1", 1, 0, "2026-09-07", " DL-1", values=fixed)])
    orders = items_frame(spark, [item_row("2", 1, 0, "2026-09-07", "DL-1", cells=[("num_billed", "0.5", None, "numbers")])])
    assert corrections.board_corrections(deals, orders).count() == 0


def test_stays_end_when_the_stage_changes(spark):
    stages = [("1", 1, "2026-09-01", "A"), ("1", 2, "2026-09-29", "A"), ("1", 3, "2026-10-27", "B"), ("2", 1, "2026-09-01", "A"), ("2", 2, "2026-09-29", None)]
    rows = [item_row(i, page, int(i), at, "DL", values={"deal_stage": stage}) for i, page, at, stage in stages]
    got = {r.deal_stage: (r.median_days, r.completed_stays, r.open_stays) for r in history.stage_dwell_time(items_frame(spark, rows + rows[:2])).collect()}
    assert got == {"A": (42.0, 2, 0), "B": (None, 0, 1)}


def test_open_value_moves_between_months(spark):
    versions = [
        ("1", 1, "2026-08-20", "Open", "10"), ("1", 3, "2026-10-02", "open", "25"), ("2", 1, "2026-08-20", "Open", "7"),
        ("2", 3, "2026-10-02", "WON", "7"), ("3", 3, "2026-10-02", "Open", None), ("4", 1, "2026-08-20", "Open", "5"), ("4", 3, "2026-10-02", None, "5"),
    ]
    rows = [item_row(i, page, int(i), at, "DL", values={"deal_status": s, "deal_value": v}) for i, page, at, s, v in versions]
    got = [tuple(r) for r in history.open_value_bridge(items_frame(spark, rows)).orderBy("month_start").collect()]
    assert got == [
        (dt.date(2026, 8, 1), 0.0, 22.0, 0.0, 0.0, 0.0, 0.0, 0.0, 22.0),
        (dt.date(2026, 9, 1), 22.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 22.0),
        (dt.date(2026, 10, 1), 22.0, 0.0, 15.0, 0.0, 7.0, 0.0, 5.0, 25.0),
    ]
    assert history.open_value_bridge(spark.createDataFrame([], ITEM_SCHEMA)).count() == 0


def test_forecast_uses_only_months_before_its_period(spark):
    series = [(dt.date(2025, m, 1), float(m)) for m in range(1, 13)]
    got = forecast.revenue_forecast(spark.createDataFrame(series, "month_start date, billed double"), "2025-11-15").orderBy("month_start").collect()
    assert [(r.month_start.month, r.role, r.actual, r.forecast) for r in got] == [
        *[(m, "holdout", float(m), 2.5) for m in range(5, 11)],
        *[(m, "future", None, 5.5) for m in (11, 12, 1, 2, 3, 4)],
    ]
    empty = forecast.revenue_forecast(spark.createDataFrame([], "month_start date, billed double"), "2025-11-15").collect()
    assert len(empty) == 12 and {r.forecast for r in empty} == {0.0}
