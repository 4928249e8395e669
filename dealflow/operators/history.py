"""Deal history from landed versions: status periods and changes between moments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealflow.functions.dates import MICROS_PER_DAY, epoch_micros
from dealflow.functions.numbers import parse_money
from dealflow.operators.cleaning import deal_columns, extract_targets, normalize_deals
from dealflow.operators.ranking import number_rows
from dealflow.operators.versions import newest_per_key
from dealflow.schemas import DEAL_MAPPING
from dealflow.sources.landed import row_ord

CHANGE_FIELDS = ("deal_status", "closure_probability", "deal_value", "deal_stage", "close_date")


def fetch_versions(deal_items: DataFrame, targets: Mapping[str, str]) -> DataFrame:
    """One row per item and fetch time with the raw values of ``targets`` (name -> cell id).

    Within one fetch the larger page, then position, wins; repeated landings
    count once.  The rows are first narrowed to the wanted cells, then
    reduced per (item, fetch) by a map-side combined aggregate.
    """
    narrow = extract_targets(
        deal_items.select("item_id", "page_id", "pos", "fetched_at", "column_values"),
        targets,
        keep=("item_id", "page_id", "pos", "fetched_at"),
    )
    return newest_per_key(narrow, ["item_id", "fetched_at"], order=("page_id", "pos"))


def _periods(versions: DataFrame, value: str) -> DataFrame:
    """Runs of consecutive versions of an item with equal ``value``, each up to the next run's start."""
    by_item = Window.partitionBy("item_id").orderBy("fetched_at")
    same = F.lag(value).over(by_item).eqNullSafe(F.col(value)) & F.lag("fetched_at").over(by_item).isNotNull()
    starts = versions.select("item_id", "fetched_at", value, same.alias("_same")).where(~F.col("_same"))
    return starts.select(
        "item_id", F.col("fetched_at").alias("valid_from"), value, F.lead("fetched_at").over(by_item).alias("valid_to")
    )


def deal_status_history(deal_items: DataFrame, mapping: Mapping[str, str] = DEAL_MAPPING) -> DataFrame:
    """One row per item and period during which its status text stayed the same.

    Versions come from :func:`fetch_versions`.  Consecutive versions with
    equal status, null equal to null, form one period.  The windows run per
    item over its versions only.
    """
    periods = _periods(fetch_versions(deal_items, {"status": mapping["deal_status"]}), "status")
    return periods.withColumn("is_current", F.col("valid_to").isNull())


def deals_as_of(deal_items: DataFrame, t, mapping: Mapping[str, str] = DEAL_MAPPING) -> DataFrame:
    """The deals table as it stood at ``t``, from the rows fetched up to then."""
    return normalize_deals(deal_items, mapping, as_of=t)


def deal_changes_between(deal_items: DataFrame, t1, t2, mapping: Mapping[str, str] = DEAL_MAPPING) -> DataFrame:
    """Deals added, removed or changed in status, probability, value, stage or close date between two moments."""
    cols = ["item_id", "deal_code", *CHANGE_FIELDS]
    before = deals_as_of(deal_items, t1, mapping).select(*cols).select(
        "item_id", F.struct(*[F.col(c) for c in cols[1:]]).alias("b")
    )
    after = deals_as_of(deal_items, t2, mapping).select(*cols).select(
        "item_id", F.struct(*[F.col(c) for c in cols[1:]]).alias("a")
    )
    both = before.join(after, "item_id", "full_outer")
    differs = None
    for c in CHANGE_FIELDS:
        d = ~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(F.col("b").isNull(), F.lit("added"))
        .when(F.col("a").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return both.select(
        "item_id",
        change.alias("change_type"),
        F.coalesce(F.col("a.deal_code"), F.col("b.deal_code")).alias("deal_code"),
        F.col("b.deal_status").alias("status_before"),
        F.col("a.deal_status").alias("status_after"),
        F.col("b.deal_value").alias("value_before"),
        F.col("a.deal_value").alias("value_after"),
    ).where(F.col("change_type").isNotNull())


def stage_transition_counts(deal_items: DataFrame, mapping: Mapping[str, str] = DEAL_MAPPING) -> DataFrame:
    """How often deals moved from one stage to another between consecutive refreshes.

    Versions are as in :func:`deal_status_history` (one per item and fetch
    time, the larger page then position winning), with the stage text as
    extracted.  Each pair of consecutive versions whose stages differ (null
    equal to null) counts one move from ``from_stage`` to ``to_stage``.
    """
    versions = fetch_versions(deal_items, {"stage": mapping["deal_stage"]})
    by_item = Window.partitionBy("item_id").orderBy("fetched_at")
    moves = versions.select(
        F.lag("stage").over(by_item).alias("from_stage"),
        F.col("stage").alias("to_stage"),
        F.lag("fetched_at").over(by_item).isNotNull().alias("_has_prev"),
    ).where(F.col("_has_prev") & ~F.col("from_stage").eqNullSafe(F.col("to_stage")))
    return moves.groupBy("from_stage", "to_stage").agg(F.count(F.lit(1)).alias("moves")).orderBy(
        F.desc("moves"), "from_stage", "to_stage"
    )


def stage_dwell_time(deal_items: DataFrame, mapping: Mapping[str, str] = DEAL_MAPPING) -> DataFrame:
    """Median days that deals spend in each stage, with the number of completed and open stays.

    A stay is a run of consecutive versions (see :func:`deal_status_history`) with the same stage text.
    It lasts until the next stay begins; an item's last stay is open and has no length.  The median is
    exact: stays are numbered in one distributed sort, and the middle ones of each stage are averaged.
    """
    stays = _periods(fetch_versions(deal_items, {"deal_stage": mapping["deal_stage"]}), "deal_stage").where(
        F.col("deal_stage").isNotNull()
    )
    days = (epoch_micros("valid_to") - epoch_micros("valid_from")) / MICROS_PER_DAY
    lengths = stays.select("deal_stage", days.alias("days"))
    ranked = number_rows(lengths, [F.col("deal_stage"), F.col("days").asc_nulls_last()], name="_seq")
    stages = ranked.groupBy("deal_stage").agg(
        F.min("_seq").alias("_first"),
        F.count("days").alias("completed_stays"),
        F.count_if(F.col("days").isNull()).alias("open_stays"),
    )
    place = F.col("_seq") - F.col("_first")
    last = F.col("completed_stays") - 1
    middle = F.when((place == F.floor(last / 2)) | (place == F.ceil(last / 2)), F.col("days"))
    return (
        ranked.join(stages, "deal_stage")
        .groupBy("deal_stage")
        .agg(
            F.avg(middle).alias("median_days"),
            F.first("completed_stays").alias("completed_stays"),
            F.first("open_stays").alias("open_stays"),
        )
    )


def open_value_bridge(deal_items: DataFrame, mapping: Mapping[str, str] = DEAL_MAPPING) -> DataFrame:
    """How the value of open deals moved in each calendar month: added, increased, decreased, won, lost, gone.

    An item is reduced to its last version of each month.  It changes the total only in months that have
    one, so no item is repeated for the months between; opening and closing are running totals over months.
    """
    month = F.trunc("fetched_at", "month")
    raw = extract_targets(
        deal_items, {c: mapping[c] for c in ("deal_status", "deal_value")}, keep=("item_id", "page_id", "pos", "fetched_at", "state")
    ).withColumn("month_start", month)
    ends = newest_per_key(raw, ["item_id", "month_start"])
    status = F.when(F.col("state") == "active", F.lower("deal_status"))
    by_item = Window.partitionBy("item_id").orderBy("month_start")
    after = ends.select("item_id", "month_start", status.alias("status"), parse_money("deal_value").alias("value")).select(
        "item_id", "month_start", "status", F.when(F.col("status") == "open", F.coalesce("value", F.lit(0))).alias("after")
    )
    moves = after.withColumn("before", F.lag("after").over(by_item))
    opened, closed = F.col("before").isNull(), F.col("after").isNull()
    gone = {kind: closed & (F.col("status") == kind) for kind in ("won", "lost")}
    change = F.col("after") - F.col("before")
    parts = {
        "added": F.when(opened, F.col("after")),
        "increased": F.when(change > 0, change),
        "decreased": F.when(change < 0, -change),
        "won": F.when(gone["won"], F.col("before")),
        "lost": F.when(gone["lost"], F.col("before")),
        "left_otherwise": F.when(closed & ~F.coalesce(F.col("status").isin("won", "lost"), F.lit(False)), F.col("before")),
    }
    monthly = moves.groupBy("month_start").agg(*[F.sum(e).alias(c) for c, e in parts.items()])
    span = deal_items.agg(F.min(month).alias("a"), F.max(month).alias("b")).where(F.col("a").isNotNull())
    months = span.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month_start"))
    filled = months.join(monthly, "month_start", "left").select(
        "month_start", *[F.coalesce(c, F.lit(0)).alias(c) for c in parts]
    )
    net = F.expr("added + increased - decreased - won - lost - left_otherwise")
    # One row per calendar month, so this window stays small at any number of deals.
    totals = filled.withColumn("net", net).withColumn("closing", F.sum("net").over(Window.orderBy("month_start")))
    return totals.select(
        "month_start",
        (F.col("closing") - F.col("net")).cast("double").alias("opening"),
        *[F.col(c).cast("double").alias(c) for c in parts],
        F.col("closing").cast("double").alias("closing"),
    )


def deal_periods(deal_items: DataFrame, mapping: Mapping[str, str] = DEAL_MAPPING) -> DataFrame:
    """The cleaned deals row of every version of every active deal, from ``version_at`` until before ``replaced_at``.

    ``replaced_at`` is null for the newest version.  At any moment these rows are those of :func:`deals_as_of`.
    """
    narrow = extract_targets(deal_items, mapping)
    versions = newest_per_key(narrow, ["item_id", "fetched_at"], order=("page_id", "pos"))
    following = F.lead("fetched_at").over(Window.partitionBy("item_id").orderBy("fetched_at"))
    periods = versions.withColumn("replaced_at", following).where(F.col("state") == "active").withColumn("row_ord", row_ord())
    typed = [e.alias(c) for c, e in deal_columns().items()]
    return periods.select(*typed, F.col("fetched_at").alias("version_at"), "replaced_at")


def orders_with_deal_version(work_orders: DataFrame, deal_items: DataFrame, mapping: Mapping[str, str] = DEAL_MAPPING) -> DataFrame:
    """Every work order with the owner, stage and sector its deal had at the PO date.

    The deal is the one with the order's exact code at that moment, of several that of the smallest
    ``row_ord``; without one, the deal's columns are null.  Each pair of code and PO date is looked up once,
    so a code with very many work orders adds no more than the days of the calendar.
    """
    kept = {"deal_item_id": "item_id", "deal_owner": "owner_code", "deal_stage": "deal_stage", "deal_sector": "sector", "version_at": "version_at"}
    periods = deal_periods(deal_items, mapping).select("deal_code", "row_ord", "replaced_at", *[F.col(c).alias(name) for name, c in kept.items()])
    moments = work_orders.select("deal_code", "po_date").where(F.col("deal_code").isNotNull() & F.col("po_date").isNotNull()).distinct()
    held = (F.col("version_at") <= F.col("po_date")) & (F.col("replaced_at").isNull() | (F.col("po_date") < F.col("replaced_at")))
    found = moments.join(periods, "deal_code").where(held).groupBy("deal_code", "po_date").agg(F.min_by(F.struct(*kept), "row_ord").alias("deal"))
    own = work_orders.select("row_ord", "item_id", "deal_code", "po_date", "billed_value_excl_gst")
    return own.join(found, ["deal_code", "po_date"], "left").select(*own.columns, *[F.col("deal")[c].alias(c) for c in kept])
