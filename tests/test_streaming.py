"""Streams over landed files: batching, late rows and restarts do not change the result."""

from __future__ import annotations

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dealflow.functions.numbers import parse_money
from dealflow.functions.text import clean_label
from dealflow.operators import metrics, quality
from dealflow.operators.cleaning import extract_targets, normalize_deals, normalize_work_orders
from dealflow.sources.landed import board_page_errors, load_landed, table_path
from dealflow.streaming import alerts, changes, ingest
from dealflow.streaming.runner import run_to_end
from tests.compare import assert_same_rows, rows_of
from tests.landed_items import item_row, items_frame


def rows(df):
    return rows_of([r.asDict() for r in df.collect()], df.columns)


def split_into_files(df, folder, parts):
    """Write ``df`` as several Parquet files, newest fetches first so older rows arrive late."""
    ranked = df.withColumn("_part", F.pmod(F.xxhash64("page_id", "pos"), F.lit(parts)))
    newest = df.agg(F.max("fetched_at")).first()[0]
    files = []
    order = [("newest", F.col("fetched_at") == F.lit(newest.isoformat(sep=" ")).cast("timestamp_ntz"))]
    order += [(f"rest{p}", (F.col("fetched_at") != F.lit(newest.isoformat(sep=" ")).cast("timestamp_ntz")) & (F.col("_part") == p)) for p in range(parts)]
    for name, cond in order:
        path = f"{folder}/{name}"
        ranked.where(cond).drop("_part").coalesce(1).write.parquet(path)
        files.append(path)
    return files


def stage(spark, source_files, target, first_n):
    """Copy the first ``first_n`` files into the stream's source folder (later files arrive on restart)."""
    for path in source_files[:first_n]:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(target)


@pytest.fixture(scope="module")
def orders_files(spark, sf0001):
    t = load_landed(spark, sf0001)
    base = tempfile.mkdtemp(prefix="dealflow-stream-src-")
    return t, split_into_files(t.order_items, base, 3)


def run_in_two_goes(spark, files, start_fn, compact=None):
    src = tempfile.mkdtemp(prefix="dealflow-stream-in-")
    out = tempfile.mkdtemp(prefix="dealflow-stream-out-") + "/out"
    ckpt = tempfile.mkdtemp(prefix="dealflow-stream-ckpt-") + "/ckpt"
    stage(spark, files, src, 2)
    run_to_end(start_fn(src, out, ckpt))
    if compact is not None:
        compact(spark, out)
    remaining = tempfile.mkdtemp(prefix="dealflow-stream-more-")
    for path in files[2:]:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(remaining)
    spark.read.parquet(remaining).write.mode("append").parquet(src)
    run_to_end(start_fn(src, out, ckpt))
    run_to_end(start_fn(src, out, ckpt))
    if compact is not None:
        compact(spark, out)
        compact(spark, out)
    return out


def test_monthly_revenue_stream(spark, orders_files):
    t, files = orders_files
    out = run_in_two_goes(spark, files, lambda s, o, c: changes.start_monthly_revenue(spark, s, o, c, max_files_per_trigger=1))
    assert_same_rows(rows(changes.read_monthly_revenue(spark, out)), rows(metrics.monthly_revenue_trend(normalize_work_orders(t.order_items))), "monthly")


def test_merged_item_log_is_read_without_a_shuffle(spark):
    base = tempfile.mkdtemp(prefix="dealflow-stream-one-")
    deals, orders, out, checkpoint = (f"{base}/{name}" for name in ("deals", "orders", "out", "checkpoint"))
    items_frame(spark, []).write.parquet(deals)

    def current(*landed):
        if landed:
            items_frame(spark, list(landed)).write.mode("append").parquet(orders)
            run_to_end(ingest.start_item_ingest(spark, deals, orders, out, checkpoint))
        df = ingest.read_current_items(spark, out)
        found = sorted(((r.item_id, r["name"], r.versions) for r in df.collect()), key=str)
        return found, "Aggregate" in df._jdf.queryExecution().optimizedPlan().toString()

    old = item_row("1", 1, 0, "2026-01-01", "old")
    first = [old, old, item_row("1", 2, 0, "2026-01-02", "new"), item_row("2", 2, 1, "2026-01-02", "gone", "deleted"), item_row(None, 2, 2, "2026-01-02", None)]
    assert current(*first) == ([("1", "new", 2), (None, None, 1)], False)
    merged = [("1", "new", 3), ("2", "back", 2), (None, None, 1)]
    assert current(item_row("1", 0, 0, "2025-12-31", "late"), item_row("2", 3, 0, "2026-01-03", "back")) == (merged, True)
    ingest.compact_current_items(spark, out)
    assert current() == (merged, False)
    assert current(item_row("2", 4, 0, "2026-01-04", "gone", "deleted")) == ([merged[0], merged[2]], True)


def test_missing_profile_stream(spark, sf0001):
    t = load_landed(spark, sf0001)
    deal_src = tempfile.mkdtemp(prefix="dealflow-deals-src-")
    order_src = tempfile.mkdtemp(prefix="dealflow-orders-src-")
    t.deal_items.write.mode("overwrite").parquet(deal_src)
    t.order_items.write.mode("overwrite").parquet(order_src)
    out = tempfile.mkdtemp(prefix="dealflow-profile-") + "/out"
    ckpt = tempfile.mkdtemp(prefix="dealflow-profile-") + "/ckpt"
    run_to_end(changes.start_missing_profile(spark, deal_src, order_src, out, ckpt))
    expected = quality.missing_profile(normalize_deals(t.deal_items), "Deals").unionByName(
        quality.missing_profile(normalize_work_orders(t.order_items), "Work Orders"))
    assert_same_rows(rows(changes.read_missing_profile(spark, out)), rows(expected), "profile")


def brute_force_alerts(spark, order_items):
    narrow = extract_targets(order_items, {"b": "num_billed", "c": "num_collected"}, keep=("item_id", "page_id", "pos", "fetched_at", "name"))
    pdf = narrow.select("item_id", "page_id", "pos", "fetched_at", clean_label("name").alias("deal_code"),
                        parse_money("b").alias("billed"), parse_money("c").alias("collected")).toPandas()
    pdf = pdf.sort_values(["item_id", "fetched_at", "page_id", "pos"]).drop_duplicates(["item_id", "fetched_at"], keep="last")
    out = []
    for item_id, g in pdf.groupby("item_id"):
        prev = False
        for r in g.itertuples():
            q = r.billed is not None and not pd.isna(r.billed) and r.billed > 0 and r.collected is not None and not pd.isna(r.collected) and r.collected == 0
            if q and not prev:
                out.append((item_id, r.fetched_at.to_pydatetime(), r.deal_code, float(r.billed)))
            prev = q
    return out


def test_collection_alert_stream(spark, orders_files):
    t, files = orders_files
    out = run_in_two_goes(spark, files, lambda s, o, c: changes.start_collection_alerts(spark, s, o, c, max_files_per_trigger=1))
    got = rows(changes.read_collection_alerts(spark, out))
    assert_same_rows(got, rows_of([dict(zip(["a", "b", "c", "d"], r)) for r in brute_force_alerts(spark, t.order_items)], ["a", "b", "c", "d"]), "alerts")


def test_page_alert_stream(spark, sf0001):
    t = load_landed(spark, sf0001)
    src = tempfile.mkdtemp(prefix="dealflow-pages-")
    pages = t.board_pages
    pages.where("page_id % 2 = 0").write.mode("append").parquet(src)
    out = tempfile.mkdtemp(prefix="dealflow-pages-out-") + "/out"
    ckpt = tempfile.mkdtemp(prefix="dealflow-pages-ckpt-") + "/ckpt"
    run_to_end(alerts.start_page_alerts(spark, src, out, ckpt))
    pages.where("page_id % 2 = 1").write.mode("append").parquet(src)
    run_to_end(alerts.start_page_alerts(spark, src, out, ckpt))
    run_to_end(alerts.start_page_alerts(spark, src, out, ckpt))
    assert_same_rows(rows(alerts.read_page_alerts(spark, out)), rows(board_page_errors(pages)), "page alerts")


def test_single_file_source(spark, sf0001):
    out = tempfile.mkdtemp(prefix="dealflow-single-") + "/out"
    ckpt = tempfile.mkdtemp(prefix="dealflow-single-") + "/ckpt"
    run_to_end(alerts.start_page_alerts(spark, table_path(sf0001, "board_pages"), out, ckpt))
    assert alerts.read_page_alerts(spark, out).count() == board_page_errors(load_landed(spark, sf0001).board_pages).count()


def test_compacted_missing_profile(spark, sf0001):
    t = load_landed(spark, sf0001)
    deal_src = tempfile.mkdtemp(prefix="dealflow-deals-src-")
    order_src = tempfile.mkdtemp(prefix="dealflow-orders-src-")
    t.deal_items.write.mode("overwrite").parquet(deal_src)
    t.order_items.write.mode("overwrite").parquet(order_src)
    out = tempfile.mkdtemp(prefix="dealflow-profile-") + "/out"
    ckpt = tempfile.mkdtemp(prefix="dealflow-profile-") + "/ckpt"
    run_to_end(changes.start_missing_profile(spark, deal_src, order_src, out, ckpt, max_files_per_trigger=1))
    changes.compact_missing_profile(spark, out)
    expected = quality.missing_profile(normalize_deals(t.deal_items), "Deals").unionByName(
        quality.missing_profile(normalize_work_orders(t.order_items), "Work Orders"))
    assert_same_rows(rows(changes.read_missing_profile(spark, out)), rows(expected), "profile")
