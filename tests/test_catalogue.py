"""Column catalogue scan and the check of cell mappings against it."""

from __future__ import annotations

from dealflow.operators.quality import column_mapping_check
from dealflow.schemas import COLUMN_CATALOGUE_SCHEMA
from dealflow.sources.landed import board_columns_scan


def test_mapping_statuses(spark):
    catalogue = spark.createDataFrame(
        [
            ("deals", "lbl_owner", "Owner", "status"),
            ("deals", "dt_close", "Close date", "text"),
            ("deals", "num_deal_value", "Deal value", "numbers"),
            ("deals", "dt_created", "Created", "date"),
            ("work_orders", "num_billed", "Billed", "formula"),
            ("work_orders", "dt_po", "Order date", "date_time"),
            ("work_orders", "LBL_EXEC", "Execution", "status"),
        ],
        COLUMN_CATALOGUE_SCHEMA,
    )
    deal_mapping = {"owner_code": "lbl_owner", "close_date": "dt_close", "deal_value": "num_deal_value", "created_date": "dt_created", "sector": "lbl_sector"}
    order_mapping = {"billed_value_excl_gst": "num_billed", "po_date": "dt_po", "execution_status": "lbl_exec"}
    got = {(r.board, r.target_column): (r.catalogue_type, r.status) for r in column_mapping_check(catalogue, deal_mapping, order_mapping).collect()}
    assert got == {
        ("deals", "owner_code"): ("status", "ok"),
        ("deals", "close_date"): ("text", "type_mismatch"),
        ("deals", "deal_value"): ("numbers", "ok"),
        ("deals", "created_date"): ("date", "ok"),
        ("deals", "sector"): (None, "missing"),
        ("work_orders", "billed_value_excl_gst"): ("formula", "type_mismatch"),
        ("work_orders", "po_date"): ("date_time", "ok"),
        ("work_orders", "execution_status"): (None, "missing"),
    }


def test_catalogue_scan_by_board(spark):
    catalogue = spark.createDataFrame(
        [("deals", "a", " Title ", "status"), ("work_orders", "b", "B", "date")], COLUMN_CATALOGUE_SCHEMA
    )
    assert [tuple(r) for r in board_columns_scan(catalogue, "deals").collect()] == [("deals", "a", " Title ", "status")]
    assert board_columns_scan(catalogue, "other").count() == 0
    assert board_columns_scan(catalogue).count() == 2
