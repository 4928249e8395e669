"""Readers of landed board exports: pages, items and column catalogues."""

from dealflow.sources.landed import (
    LandedTables,
    board_columns_scan,
    board_items_scan,
    board_page_errors,
    load_landed,
)
from dealflow.sources.responses import read_responses, response_columns, response_errors, response_items

__all__ = [
    "LandedTables",
    "board_columns_scan",
    "board_items_scan",
    "board_page_errors",
    "load_landed",
    "read_responses",
    "response_columns",
    "response_errors",
    "response_items",
]
