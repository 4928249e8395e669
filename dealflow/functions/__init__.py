"""Column expressions shared by the operators: text, dates, numbers, cells."""

from dealflow.functions.cells import cell_value
from dealflow.functions.dates import (
    days_floor,
    month_label,
    parse_date_text,
    quarter_label,
    timestamp_literal,
)
from dealflow.functions.formatting import format_amount, format_percent
from dealflow.functions.numbers import parse_money
from dealflow.functions.text import blank_to_null, standardize_probability_label, strip_whitespace

__all__ = [
    "blank_to_null",
    "cell_value",
    "days_floor",
    "format_amount",
    "format_percent",
    "month_label",
    "parse_date_text",
    "parse_money",
    "quarter_label",
    "standardize_probability_label",
    "strip_whitespace",
    "timestamp_literal",
]
