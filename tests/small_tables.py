"""Small hand-made deals and work-orders tables with odd rows (shared codes, nulls, orphans)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dealflow.schemas import DEALS_COLUMNS, WORK_ORDERS_COLUMNS

AS_OF = "2025-06-30 00:00:00"

DEALS_TYPES = {
    "row_ord": "bigint", "item_id": "string", "deal_code": "string", "owner_code": "string", "client_code": "string",
    "deal_status": "string", "close_date": "timestamp_ntz", "closure_probability": "string", "deal_value": "decimal(18,4)",
    "tentative_close_date": "timestamp_ntz", "deal_stage": "string", "product_deal": "string", "sector": "string",
    "created_date": "timestamp_ntz",
}
ORDERS_TYPES = {
    "row_ord": "bigint", "item_id": "string", "deal_code": "string", "customer_code": "string", "serial_number": "string",
    "nature_of_work": "string", "execution_status": "string", "data_delivery_date": "timestamp_ntz", "po_date": "timestamp_ntz",
    "document_type": "string", "sector": "string", "type_of_work": "string", "amount_excl_gst": "decimal(18,4)",
    "amount_incl_gst": "decimal(18,4)", "billed_value_excl_gst": "decimal(18,4)", "collected_amount": "decimal(18,4)",
    "project_stage": "string",
}


def _d(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def _m(v):
    return None if v is None else Decimal(str(v))


# row_ord, code, owner, status, probability, value, stage, sector, created, close
_DEALS = [
    (1, "D1", "O1", "Open", "High", 1500, "Lead", "Mining", "2025-03-31", None),
    (2, "D2", "O1", "open", "Medium", 2000, "Lead", "Mining", "2025-04-01", None),
    (3, "D3", "O2", "Won", "Low", 9000, "Final", "Energy", "2025-01-01", "2025-01-31"),
    (4, "D3", "O2", "Lost", "Unknown", None, "Final", "Energy", "2025-02-10", "2025-02-05"),
    (5, "D4", None, "Open", "Very High", 4000, None, "Renewable Energy", None, None),
    (6, "D5", "O3", "Closed", "Low", None, "Final", None, "2025-01-01", "2025-04-01"),
]

# row_ord, code, status, sector, billed, collected, po_date
_ORDERS = [
    (1, "D1", None, "Mining", 500, 0, "2025-01-15"),
    (2, "D1", "Completed", "Mining", 300, 300, "2025-02-15"),
    (3, "D3", "Completed", "Energy", 1000, None, "2025-02-20"),
    (4, "D9", "Not Started", None, 200, 100, None),
    (5, "D2", "Ongoing", "Mining", None, None, "2025-04-01"),
]


def small_deals(spark):
    rows = []
    for ro, code, owner, status, prob, value, stage, sector, created, close in _DEALS:
        r = dict.fromkeys(DEALS_COLUMNS)
        r.update(row_ord=ro, item_id=f"d{ro}", deal_code=code, owner_code=owner, deal_status=status,
                 closure_probability=prob, deal_value=_m(value), deal_stage=stage, sector=sector,
                 created_date=_d(created), close_date=_d(close))
        rows.append(tuple(r[c] for c in DEALS_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} {DEALS_TYPES[c]}" for c in DEALS_COLUMNS))


def small_work_orders(spark):
    rows = []
    for ro, code, status, sector, billed, collected, po in _ORDERS:
        r = dict.fromkeys(WORK_ORDERS_COLUMNS)
        r.update(row_ord=ro, item_id=f"w{ro}", deal_code=code, execution_status=status, sector=sector,
                 billed_value_excl_gst=_m(billed), collected_amount=_m(collected), po_date=_d(po))
        rows.append(tuple(r[c] for c in WORK_ORDERS_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} {ORDERS_TYPES[c]}" for c in WORK_ORDERS_COLUMNS))


def typed_frame(spark, rows, columns, types):
    """A DataFrame of ``rows`` given as dicts, in ``columns`` order with missing keys null."""
    data = []
    for r in rows:
        full = dict.fromkeys(columns)
        full.update(r)
        data.append(tuple(full[c] for c in columns))
    return spark.createDataFrame(data, ", ".join(f"{c} {types[c]}" for c in columns))
