"""Table schemas, default cell mappings and fixed business values."""

from __future__ import annotations

from pyspark.sql import types as T

CELL_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)
CELLS_TYPE = T.ArrayType(CELL_TYPE)

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("column_values", CELLS_TYPE),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("board", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("request_cursor", T.StringType()),
        T.StructField("next_cursor", T.StringType()),
        T.StructField("board_count", T.IntegerType()),
        T.StructField("item_count", T.IntegerType()),
        T.StructField("error_messages", T.ArrayType(T.StringType())),
        T.StructField("corrupt_record", T.StringType()),
    ]
)

COLUMN_CATALOGUE_SCHEMA = T.StructType(
    [
        T.StructField("board", T.StringType()),
        T.StructField("column_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

DEALS_BOARD = "deals"
WORK_ORDERS_BOARD = "work_orders"

# Default mapping of the deals board: target column -> board cell id.
DEAL_MAPPING: dict[str, str] = {
    "owner_code": "lbl_owner",
    "client_code": "dd_client",
    "deal_status": "lbl_deal_status",
    "close_date": "dt_close",
    "closure_probability": "lbl_probability",
    "deal_value": "num_deal_value",
    "tentative_close_date": "dt_tentative",
    "deal_stage": "lbl_stage",
    "product_deal": "lbl_product",
    "sector": "lbl_deal_sector",
    "created_date": "dt_created",
}

# Default mapping of the work-orders board: target column -> board cell id.
ORDER_MAPPING: dict[str, str] = {
    "customer_code": "dd_customer",
    "serial_number": "dd_serial",
    "nature_of_work": "lbl_nature",
    "execution_status": "lbl_exec",
    "data_delivery_date": "dt_delivery",
    "po_date": "dt_po",
    "document_type": "lbl_doctype",
    "sector": "lbl_wo_sector",
    "type_of_work": "lbl_worktype",
    "amount_excl_gst": "num_amt_excl",
    "amount_incl_gst": "num_amt_incl",
    "billed_value_excl_gst": "num_billed",
    "collected_amount": "num_collected",
    "project_stage": "lbl_pstage",
}

DEAL_DATE_COLUMNS = ("close_date", "tentative_close_date", "created_date")
DEAL_MONEY_COLUMNS = ("deal_value",)
DEAL_TRIMMED_COLUMNS = ("owner_code", "client_code", "product_deal", "sector")

ORDER_DATE_COLUMNS = ("data_delivery_date", "po_date")
ORDER_MONEY_COLUMNS = (
    "amount_excl_gst",
    "amount_incl_gst",
    "billed_value_excl_gst",
    "collected_amount",
)
ORDER_TRIMMED_COLUMNS = ("deal_code", "customer_code", "sector", "type_of_work")

DATE_COLUMNS = DEAL_DATE_COLUMNS + ORDER_DATE_COLUMNS
MONEY_COLUMNS = DEAL_MONEY_COLUMNS + ORDER_MONEY_COLUMNS

MONEY_TYPE = T.DecimalType(18, 4)

DEALS_COLUMNS = (
    "row_ord",
    "item_id",
    "deal_code",
    "owner_code",
    "client_code",
    "deal_status",
    "close_date",
    "closure_probability",
    "deal_value",
    "tentative_close_date",
    "deal_stage",
    "product_deal",
    "sector",
    "created_date",
)

WORK_ORDERS_COLUMNS = (
    "row_ord",
    "item_id",
    "deal_code",
    "customer_code",
    "serial_number",
    "nature_of_work",
    "execution_status",
    "data_delivery_date",
    "po_date",
    "document_type",
    "sector",
    "type_of_work",
    "amount_excl_gst",
    "amount_incl_gst",
    "billed_value_excl_gst",
    "collected_amount",
    "project_stage",
)

# Weight of each closure-probability label in the weighted pipeline value;
# every other label, 'Unknown' included, weighs OTHER_PROBABILITY_WEIGHT.
PROBABILITY_WEIGHTS: dict[str, float] = {"High": 0.8, "Medium": 0.5, "Low": 0.2}
OTHER_PROBABILITY_WEIGHT = 0.1

# Fields whose nulls the pipeline and revenue analyses warn about.
PIPELINE_CRITICAL_FIELDS = ("deal_value", "closure_probability", "deal_stage", "close_date")
REVENUE_CRITICAL_FIELDS = ("billed_value_excl_gst", "collected_amount", "po_date")

# Rows a landed page position is numbered by: page_id * ROW_ORD_PAGE_FACTOR + pos.
ROW_ORD_PAGE_FACTOR = 1000
