"""Both sides of every data-quality threshold."""

from __future__ import annotations

from decimal import Decimal

import pytest

from dealflow.operators import quality
from dealflow.schemas import DEALS_COLUMNS
from tests.small_tables import DEALS_TYPES, typed_frame


def deals_with(spark, n_rows, null_values=0, codes=None):
    rows = []
    for i in range(n_rows):
        code = codes[i] if codes is not None else f"C{i}"
        rows.append({"row_ord": i + 1, "item_id": str(i), "deal_code": code,
                     "deal_value": None if i < null_values else Decimal(i), "closure_probability": "Low"})
    return typed_frame(spark, rows, DEALS_COLUMNS, DEALS_TYPES)


@pytest.mark.parametrize("repeated,severity", [(10, "Medium"), (11, "High")])
def test_duplicate_severity(spark, repeated, severity):
    codes = ["X"] * repeated + ["Y"]
    r = quality.duplicate_keys(deals_with(spark, len(codes), codes=codes), "Deals").collect()
    assert [(x.issue_count, x.severity, x.affected_values) for x in r] == [(repeated, severity, "X")]


def test_duplicates_sample_and_nulls(spark):
    codes = ["B", "A", "B", None, "A", None, "C", "C", "D", "D", "E", "E", "F", "F", "G"]
    r = quality.duplicate_keys(deals_with(spark, len(codes), codes=codes), "Deals").first()
    assert r.issue_count == 14
    assert r.affected_values == "B, A, None, C, D"
    assert quality.duplicate_keys(deals_with(spark, 3), "Deals").count() == 0
    case = quality.duplicate_keys(deals_with(spark, 2, codes=[" DL-1", "DL-1"]), "Deals")
    assert case.count() == 0


@pytest.mark.parametrize("nulls,severity", [(5, None), (6, "Low"), (10, "Low"), (11, "Medium"), (25, "Medium"), (26, "High")])
def test_missing_thresholds(spark, nulls, severity):
    df = deals_with(spark, 100, null_values=nulls)
    rows = {r.column_name: r for r in quality.missing_profile(df, "Deals").collect()}
    if severity is None:
        assert "deal_value" not in rows
    else:
        assert rows["deal_value"].severity == severity
        assert rows["deal_value"].missing_percentage == float(nulls)
        assert rows["deal_value"].issue_count == nulls


def test_missing_rounding(spark):
    df = deals_with(spark, 3, null_values=1)
    r = {x.column_name: x for x in quality.missing_profile(df, "Deals").collect()}["deal_value"]
    assert r.missing_percentage == 33.33 and r.severity == "High"
    assert quality.missing_profile(df.where("false"), "Deals").count() == 0


@pytest.mark.parametrize("nulls,warns", [(0, None), (10, False), (11, True)])
def test_critical_field_warning(spark, nulls, warns):
    df = deals_with(spark, 100, null_values=nulls)
    rows = {r.field: r for r in quality.critical_field_nulls(df, ["deal_value", "closure_probability"], "pipeline").collect()}
    if warns is None:
        assert "deal_value" not in rows
    else:
        assert rows["deal_value"].null_count == nulls and rows["deal_value"].total_records == 100
        assert (rows["deal_value"].warning is not None) == warns
        if warns:
            assert rows["deal_value"].warning == "deal_value: 11.0% missing (11 records)"
    assert "closure_probability" not in rows


def test_fanout_counts_codes_exactly(spark):
    from dealflow.schemas import WORK_ORDERS_COLUMNS
    from tests.small_tables import ORDERS_TYPES
    codes = ["A", "A", "a", "", "", None, None, "B"]
    df = typed_frame(spark, [{"row_ord": i, "deal_code": c} for i, c in enumerate(codes)], WORK_ORDERS_COLUMNS, ORDERS_TYPES)
    r = quality.join_fanout(df).collect()
    assert [(x.issue_count, x.message) for x in r] == [(2, "2 deals have multiple work orders")]
