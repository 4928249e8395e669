"""Column functions on hand-built values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from dealflow.functions import parse_date_text, parse_money
from dealflow.functions.text import clean_label, standardize_probability_label
from dealflow.operators.cleaning import add_aging, add_calendar_labels, extract_targets

D = dt.datetime

DATE_CASES = [
    ("46079", D(2026, 2, 26)),
    ("45680.9", D(2025, 1, 23)),
    ("-1.9", D(1899, 12, 29)),
    ("2025", D(1905, 7, 17)),
    ("20250101", None),
    ("2025-03-04", D(2025, 3, 4)),
    ("2026-09-28", D(2026, 9, 28)),
    ("2025-03-04T10:11:12", D(2025, 3, 4, 10, 11, 12)),
    ("2025-03-04T10:11:12+05:30", D(2025, 3, 4, 10, 11, 12)),
    ("2025-03-04 10:11:12Z", D(2025, 3, 4, 10, 11, 12)),
    ("01/12/2025", D(2025, 1, 12)),
    ("13/12/2025", D(2025, 12, 13)),
    ("4 Mar 2025", D(2025, 3, 4)),
    ("04-MAR-2025", D(2025, 3, 4)),
    ("March 4, 2025", D(2025, 3, 4)),
    ("mar 4, 2025", D(2025, 3, 4)),
    ("2025/3/4", D(2025, 3, 4)),
    ("3-4-2025", D(2025, 3, 4)),
    ("25-12-2025", D(2025, 12, 25)),
    ("12-25-2025", D(2025, 12, 25)),
    ("3/4-2025", None),
    ("2025-02-30", None),
    ("4 Mar 25", None),
    ("nan", None),
    ("n/a", None),
    ("TBD", None),
    ("invalid", None),
    ("  2025-03-04 \t", D(2025, 3, 4)),
    (None, None),
]


def test_date_parsing(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(DATE_CASES)], "i int, v string")
    got = {r.i: r.p for r in df.select("i", parse_date_text("v").alias("p")).collect()}
    for i, (v, want) in enumerate(DATE_CASES):
        assert got[i] == want, f"{v!r}: {got[i]} != {want}"


def test_day_first_reading(spark):
    df = spark.createDataFrame([("01/12/2025",), ("13/12/2025",), ("12/13/2025",), ("03-04-2025",), ("12-25-2025",)], "v string")
    got = [r.p for r in df.select(parse_date_text("v", day_first=True).alias("p")).collect()]
    assert got == [D(2025, 12, 1), D(2025, 12, 13), D(2025, 12, 13), D(2025, 4, 3), D(2025, 12, 25)]


def test_dates_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(v,) for v, _ in DATE_CASES], "v string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        a = [r.p for r in df.select(parse_date_text("v").alias("p")).collect()]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        b = [r.p for r in df.select(parse_date_text("v").alias("p")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert a == b


MONEY_CASES = [
    (" 12.5 ", Decimal("12.5")),
    ("1e3", Decimal("1000")),
    ("0.49e5", Decimal("49000")),
    ("-7", Decimal("-7")),
    ("1.00005", Decimal("1.0001")),
    ("-1.00005", Decimal("-1.0001")),
    ("1,000", None),
    ("₹5", None),
    ("149138 INR", None),
    ("12d", None),
    ("NaN", None),
    ("Infinity", None),
    ("-", None),
    ("", None),
    ("1e14", None),
    ("　42　", Decimal("42")),
    (None, None),
]


def test_money_parsing(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(MONEY_CASES)], "i int, v string")
    got = {r.i: r.n for r in df.select("i", parse_money("v").alias("n")).collect()}
    for i, (v, want) in enumerate(MONEY_CASES):
        assert got[i] == want, f"{v!r}: {got[i]} != {want}"


def test_clean_label(spark):
    cases = [("\t Mining\n", "Mining"), ("", None), ("  ", ""), (None, None), ("Railways　", "Railways"),
             ("Renewable\xa0Energy", "Renewable\xa0Energy"), ("\xa0mining ", "mining"), ("a\x1cb\x1f", "a\x1cb")]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = {r.i: r.c for r in df.select("i", clean_label("v").alias("c")).collect()}
    for i, (v, want) in enumerate(cases):
        assert got[i] == want, f"{v!r}"


def test_standardize_probability(spark):
    cases = [(" HIGH ", "High"), ("med", "Medium"), (" Medium ", "Medium"), ("low", "Low"), (None, "Unknown"),
             (" ", "Unknown"), (" Very High", " Very High"), ("High (old)", "High (old)")]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = {r.i: r.p for r in df.select("i", standardize_probability_label("v").alias("p")).collect()}
    for i, (v, want) in enumerate(cases):
        assert got[i] == want, f"{v!r}"


def test_cell_extraction(spark):
    cells = "array<struct<id:string,text:string,value:string,type:string>>"
    rows = [
        ("a", [("d", "x", '{"date":"2025-03-04"}', "date")]),
        ("b", [("d", "x", '{"date":null}', "date")]),
        ("c", [("d", "x", "{bad", "date")]),
        ("d", [("d", "x", "[1]", "date")]),
        ("e", [("d", "x", "{}", "date")]),
        ("f", [("d", "x", None, "date")]),
        ("g", [("d", "Won", '{"index":1}', "status")]),
        ("h", [("d", "", None, "status")]),
        ("i", []),
        ("j", [("d", "first", None, "text"), ("d", "second", None, "text")]),
        ("k", [("d", "x", '{"date":"2025-01-01"}', None)]),
        ("l", [("D", "other case", None, "text")]),
    ]
    df = spark.createDataFrame(rows, f"item_id string, column_values {cells}")
    got = {r.item_id: r.v for r in extract_targets(df, {"v": "d"}, keep=("item_id",)).collect()}
    assert got == {"a": "2025-03-04", "b": None, "c": "x", "d": "x", "e": "x", "f": "x", "g": "Won", "h": None,
                   "i": None, "j": "first", "k": "x", "l": None}


def test_calendar_labels_and_aging(spark):
    df = spark.createDataFrame(
        [("a", D(2025, 3, 4, 23, 0), D(2025, 3, 4, 22, 0), D(2025, 6, 1)),
         ("b", None, D(2025, 1, 1), None),
         ("c", D(2025, 1, 1, 0, 0), D(2025, 1, 1, 1, 0), D(2025, 6, 30)),
         ("d", D(2025, 10, 1), None, D(2025, 6, 29, 23, 59))],
        "item_id string, close_date timestamp_ntz, created_date timestamp_ntz, tentative_close_date timestamp_ntz",
    )
    labels = {r.item_id: (r.date_text, r.month_year, r.quarter) for r in add_calendar_labels(df).collect()}
    assert labels["a"] == ("2025-03-04", "Mar 2025", "Q1 2025")
    assert labels["b"] == ("", "Unknown", "Unknown")
    assert labels["d"] == ("2025-10-01", "Oct 2025", "Q4 2025")
    aged = {r.item_id: (r.days_between, r.is_overdue) for r in add_aging(df, "2025-06-30").collect()}
    assert aged["a"] == (0, True)
    assert aged["b"] == (None, False)
    assert aged["c"] == (1, False)
    assert aged["d"] == (None, True)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_as_of_literal_is_zoneless(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("a", None, None, D(2025, 6, 29, 23, 59))],
                                   "item_id string, close_date timestamp_ntz, created_date timestamp_ntz, tentative_close_date timestamp_ntz")
        assert add_aging(df, dt.datetime(2025, 6, 30)).first().is_overdue is True
        assert add_aging(df, "2025-06-29 23:59:00").first().is_overdue is False
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_day_counts_ignore_daylight_saving(spark, zone):
    from dealflow.functions.dates import days_floor, epoch_micros
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(D(2025, 3, 1), D(2025, 4, 1)), (D(2025, 3, 9, 2, 30), D(2025, 3, 10, 2, 29)), (D(2025, 3, 30, 2, 30), D(2025, 3, 29, 3, 0))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        got = [(r.d, r.ma, r.mb) for r in df.select(days_floor("a", "b").alias("d"), epoch_micros("a").alias("ma"), epoch_micros("b").alias("mb")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [g[0] for g in got] == [31, 0, -1]
    epoch = D(1970, 1, 1)
    assert got[1][1] == int((D(2025, 3, 9, 2, 30) - epoch).total_seconds() * 1_000_000)
