"""Building small landed item rows for tests."""

from __future__ import annotations

import datetime as dt

from dealflow.schemas import DEAL_MAPPING, ITEM_SCHEMA

CELL_TYPES = {"date": ("close_date", "tentative_close_date", "created_date"), "numbers": ("deal_value",)}


def deal_cells(values: dict) -> list[tuple]:
    """Cells of a deals-board item from target values (text only; dates carry JSON values)."""
    cells = []
    for target, cell_id in DEAL_MAPPING.items():
        if target not in values:
            continue
        text = values[target]
        if target in CELL_TYPES["date"]:
            cells.append((cell_id, text or "", None, "date"))
        elif target in CELL_TYPES["numbers"]:
            cells.append((cell_id, text or "", None, "numbers"))
        else:
            cells.append((cell_id, text or "", None, "status"))
    return cells


def item_row(item_id, page_id, pos, fetched_at, name, state="active", values=None, cells=None):
    f = dt.datetime.fromisoformat(fetched_at)
    return (item_id, page_id, pos, f, name, state, f - dt.timedelta(days=1), cells if cells is not None else deal_cells(values or {}))


def items_frame(spark, rows):
    return spark.createDataFrame(rows, ITEM_SCHEMA)
