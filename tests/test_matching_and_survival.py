"""Mistyped deal codes, deal versions at the PO date, facets and survival on small worked tables."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import pytest

from dealflow.operators.history import deals_as_of, orders_with_deal_version
from dealflow.operators.joins import typo_rematches
from dealflow.operators.metrics import close_time_survival, deal_facets
from dealflow.schemas import DEALS_COLUMNS, WORK_ORDERS_COLUMNS
from tests.landed_items import item_row, items_frame
from tests.small_tables import DEALS_TYPES, ORDERS_TYPES, typed_frame


def deals_frame(spark, rows):
    return typed_frame(spark, [{"row_ord": i, "item_id": f"d{i}"} | r for i, r in enumerate(rows)], DEALS_COLUMNS, DEALS_TYPES)


def orders_frame(spark, rows):
    return typed_frame(spark, [{"row_ord": i, "item_id": f"w{i}"} | r for i, r in enumerate(rows)], WORK_ORDERS_COLUMNS, ORDERS_TYPES)


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_typo_rematches_equal_comparing_all_pairs(spark):
    letters = ["".join(p) for n in (1, 2, 3) for p in itertools.product("aé", repeat=n)]
    deal_codes = [None, "", " ", "AA", "aaé", "ÉÉÉ", " aa", "b😀b", "xyxy"]
    order_codes = [*letters, None, "", " ", "bb", "b😀", "b😀bb", "c😀b", "yxyx", "xyx", "xyxyx"]
    found = typo_rematches(orders_frame(spark, [{"deal_code": c} for c in order_codes]), deals_frame(spark, [{"deal_code": c} for c in deal_codes])).collect()
    expected = {}
    folded = [(c or "").strip().lower() for c in deal_codes]
    for i, code in enumerate(order_codes):
        own = (code or "").strip().lower()
        near = sorted({f for f in folded if f and one_edit_apart(own, f)}) if own and own not in folded else []
        if near:
            places = [k for k, f in enumerate(folded) if f in near]
            expected[i] = (near, len(places), deal_codes[places[0]] if len(near) == 1 else None)
    assert {r.row_ord: (r.candidate_codes, r.matching_deals, r.matched_code) for r in found} == expected


def test_orders_carry_the_deal_as_it_was(spark):
    def version(item, page, day, code, stage, state="active"):
        return item_row(item, page, 0, f"2026-09-{day:02}", code, state, {"deal_stage": stage, "owner_code": f"o{page}", "sector": "Mining"})

    landed = [
        version("1", 11, 1, "D1", "Lead"), version("1", 21, 8, "D1", "Offer"), version("1", 21, 8, "D1", "Offer"), version("1", 31, 15, "D1", "Won", "archived"),
        version("2", 32, 15, "D1", "New"), version("3", 12, 8, "D1", "Other"), version("4", 13, 1, "D2", "Lead"), version("4", 23, 8, "D3", "Lead"),
    ]
    items = items_frame(spark, landed)
    days = [None, *[dt.datetime(2026, 8, 31) + dt.timedelta(hours=12 * h) for h in range(0, 40, 3)], dt.datetime(2026, 9, 8)]
    orders = [{"deal_code": c, "po_date": d} for c in ("D1", "D2", "D3", "d1", None) for d in days]
    found = {r.row_ord: r for r in orders_with_deal_version(orders_frame(spark, orders), items).collect()}
    assert len(found) == len(orders)
    tables = {d: deals_as_of(items, d).collect() for d in days if d}
    for i, order in enumerate(orders):
        then = [r for r in tables.get(order["po_date"], []) if r.deal_code == order["deal_code"] is not None]
        deal = min(then, key=lambda r: r.row_ord, default=None)
        row = found[i]
        assert (row.deal_item_id, row.deal_owner, row.deal_stage, row.deal_sector) == ((deal.item_id, deal.owner_code, deal.deal_stage, deal.sector) if deal else (None,) * 4)
        assert row.version_at is None if deal is None else row.version_at <= row.po_date


def test_facets_count_every_combination(spark):
    rows = [{"deal_stage": s, "sector": c, "owner_code": o, "deal_value": v} for s, c, o, v in
            [("A", "x", "o", Decimal("1.5")), ("A", "y", "o", None), (None, "x", "o", Decimal(2)), ("A", "x", None, Decimal(4)), ("", None, None, None)]]
    expected = {}
    for chosen in itertools.product((True, False), repeat=3):
        for r in rows:
            key = tuple(r[c] if take else None for c, take in zip(("deal_stage", "sector", "owner_code"), chosen, strict=True))
            if sum(k is not None for k in key) == sum(chosen):
                n, value, valued = expected.get(key, (0, 0, 0))
                expected[key] = (n + 1, value + float(r["deal_value"] or 0), valued + (r["deal_value"] is not None))
    found = deal_facets(deals_frame(spark, rows)).collect()
    assert len(found) == len(expected)
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected
    assert [tuple(r) for r in deal_facets(deals_frame(spark, [])).collect()] == [(None, None, None, 0, 0.0, 0)]


def test_survival_counts_open_deals(spark):
    start, as_of = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 21)

    def deal(closed_after=None, status="Won", created=start):
        return {"created_date": created, "close_date": None if closed_after is None else created + dt.timedelta(days=closed_after), "deal_status": status}

    # Closed after 10 days; open for 20; closes later, so open for 20; no known length; negative length; no creation date.
    rows = [deal(10), deal(status="OPEN"), deal(30), deal(status="Lost"), deal(status=" open"), deal(-3), {"deal_status": "Open"}, deal(20)]
    found = [tuple(r) for r in close_time_survival(deals_frame(spark, rows), as_of).orderBy("days").collect()]
    assert found == [(10, 4, 1, 0.75), (20, 3, 1, pytest.approx(0.5))]
    assert close_time_survival(deals_frame(spark, []), as_of).collect() == []
