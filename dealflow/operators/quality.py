"""Data-quality issues of the cleaned tables, as one issue table.

Issues share the columns ``dataset, issue_type, column_name, issue_count,
missing_percentage, affected_values, severity``.  Each check is one
aggregate pass; samples are cut to a fixed number of keys before they are
gathered, so no check collects an unbounded group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from dealflow.functions.formatting import format_percent
from dealflow.schemas import (
    DATE_COLUMNS,
    DEAL_MAPPING,
    DEALS_BOARD,
    MONEY_COLUMNS,
    ORDER_MAPPING,
    WORK_ORDERS_BOARD,
)

ISSUE_COLUMNS = (
    "dataset",
    "issue_type",
    "column_name",
    "issue_count",
    "missing_percentage",
    "affected_values",
    "severity",
)

DUPLICATE_HIGH_ROWS = 10
MISSING_REPORT_PCT = 5.0
MISSING_MEDIUM_PCT = 10.0
MISSING_HIGH_PCT = 25.0
CRITICAL_WARN_PCT = 10.0


def _issue(
    dataset: str,
    issue_type: str,
    column_name: Column,
    issue_count: Column,
    missing_percentage: Column,
    affected_values: Column,
    severity: Column,
) -> list[Column]:
    return [
        F.lit(dataset).alias("dataset"),
        F.lit(issue_type).alias("issue_type"),
        column_name.cast("string").alias("column_name"),
        issue_count.cast("bigint").alias("issue_count"),
        missing_percentage.cast("double").alias("missing_percentage"),
        affected_values.cast("string").alias("affected_values"),
        severity.alias("severity"),
    ]


def duplicate_keys(df: DataFrame, dataset: str, key: str = "deal_code", sample: int = 5) -> DataFrame:
    """At most one 'duplicates' issue: all rows in repeated-key groups (null keys equal).

    ``affected_values`` lists the first ``sample`` repeated keys by first
    appearance (smallest ``row_ord``), a null key written 'None'.  Severity is
    'High' above 10 rows, else 'Medium'.
    """
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min("row_ord").alias("_first"))
    repeated = groups.where(F.col("_n") > 1)
    total = repeated.agg(F.sum("_n").alias("_rows"))
    shown = (
        repeated.orderBy("_first")
        .limit(sample)
        .agg(
            F.array_join(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("_first", F.coalesce(F.col(key), F.lit("None")).alias("k")))),
                    lambda x: x["k"],
                ),
                ", ",
            ).alias("_sample")
        )
    )
    # Both parts are single rows; the sample joins as a scalar subquery.
    return total.where(F.col("_rows").isNotNull()).select(
        *_issue(
            dataset,
            "duplicates",
            F.lit(key),
            F.col("_rows"),
            F.lit(None),
            shown.scalar(),
            F.when(F.col("_rows") > DUPLICATE_HIGH_ROWS, F.lit("High")).otherwise(F.lit("Medium")),
        )
    )


def _null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: position, name, nulls and table rows, from a single pass."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    per_column = F.array(
        *[
            F.struct(F.lit(i).alias("col_pos"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
            for i, c in enumerate(columns)
        ]
    )
    return counts.select("_rows", F.inline(per_column))


def missing_issues(counts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """'missing_data' issues from per-column null counts.

    ``counts`` has dataset, col_pos, column_name, nulls and _rows (table
    rows).  A column is reported when more than 5% is null; severity uses
    the unrounded share: 'High' above 25, 'Medium' above 10, else 'Low'.
    The share is shown rounded to 2 places, half to even.
    """
    pct = F.lit(100.0) * F.col("nulls") / F.col("_rows")
    severity = (
        F.when(pct > MISSING_HIGH_PCT, F.lit("High"))
        .when(pct > MISSING_MEDIUM_PCT, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )
    return counts.where((F.col("_rows") > 0) & (pct > MISSING_REPORT_PCT)).select(
        F.col("dataset"),
        F.lit("missing_data").alias("issue_type"),
        F.col("column_name"),
        F.col("nulls").cast("bigint").alias("issue_count"),
        F.bround(pct, 2).alias("missing_percentage"),
        F.lit(None).cast("string").alias("affected_values"),
        severity.alias("severity"),
        *keep,
    )


def missing_profile(df: DataFrame, dataset: str, columns: Sequence[str] | None = None, with_position: bool = False) -> DataFrame:
    """One 'missing_data' issue per column of ``df`` more than 5% null (see :func:`missing_issues`)."""
    columns = list(columns or df.columns)
    counts = _null_counts(df, columns).withColumn("dataset", F.lit(dataset))
    return missing_issues(counts, keep=("col_pos",) if with_position else ())


def join_fanout(work_orders: DataFrame) -> DataFrame:
    """At most one 'one_to_many' issue: number of non-null deal codes on several work orders."""
    many = (
        work_orders.where(F.col("deal_code").isNotNull())
        .groupBy("deal_code")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .agg(F.count(F.lit(1)).alias("_codes"))
    )
    return many.where(F.col("_codes") > 0).select(
        F.lit("Join").alias("dataset"),
        F.lit("one_to_many").alias("issue_type"),
        F.lit("deal_code").alias("column_name"),
        F.col("_codes").alias("issue_count"),
        F.lit("Medium").alias("severity"),
        F.concat(F.col("_codes").cast("string"), F.lit(" deals have multiple work orders")).alias("message"),
    )


def null_warning(field: str, nulls: str, rows: str) -> Column:
    """Text such as 'deal_value: 12.5% missing (3 records)' when more than 10% of the rows lack the field, else null."""
    pct = F.lit(100.0) * F.col(nulls) / F.col(rows)
    text = F.concat(F.col(field), F.lit(": "), format_percent(pct, 1), F.lit("% missing ("), F.col(nulls).cast("string"), F.lit(" records)"))
    return F.when(pct > CRITICAL_WARN_PCT, text)


def critical_field_nulls(df: DataFrame, fields: Sequence[str], analysis: str | None = None) -> DataFrame:
    """Nulls per field over the given rows, with a warning when more than 10% are null.

    One row per field with at least one null.  The warning reads
    '<field>: <pct with one decimal>% missing (<count> records)'.
    """
    present = [f for f in fields if f in df.columns]
    counts = _null_counts(df, present)
    warning = null_warning("column_name", "nulls", "_rows")
    head = [F.lit(analysis).alias("analysis")] if analysis is not None else []
    return counts.where(F.col("nulls") > 0).select(
        *head,
        F.col("column_name").alias("field"),
        F.col("nulls").alias("null_count"),
        F.col("_rows").alias("total_records"),
        warning.alias("warning"),
    )


_SEVERITY_RANK = {"High": 1, "Medium": 2, "Low": 3}


def quality_report(deals: DataFrame, work_orders: DataFrame) -> DataFrame:
    """All issues of a load, numbered in discovery order and ordered by severity.

    Discovery order: deals duplicates, deals missing columns (table order),
    work-order duplicates, work-order missing columns, then the join fan-out.
    The report holds a bounded number of rows (a few per column), so its
    final numbering and sort are cheap.
    """
    def block(df: DataFrame, n: int, pos: Column) -> DataFrame:
        return df.select(*ISSUE_COLUMNS, F.lit(n).alias("_block"), pos.alias("_pos"))

    fan = join_fanout(work_orders).select(
        *_issue("Join", "one_to_many", F.col("column_name"), F.col("issue_count"), F.lit(None), F.lit(None), F.col("severity"))
    )
    issues = (
        block(duplicate_keys(deals, "Deals"), 0, F.lit(0))
        .unionByName(block(missing_profile(deals, "Deals", with_position=True), 1, F.col("col_pos")))
        .unionByName(block(duplicate_keys(work_orders, "Work Orders"), 2, F.lit(0)))
        .unionByName(block(missing_profile(work_orders, "Work Orders", with_position=True), 3, F.col("col_pos")))
        .unionByName(block(fan, 4, F.lit(0)))
    )
    rank = F.col("severity")
    severity_rank = F.when(rank == "High", 1).when(rank == "Medium", 2).otherwise(3)
    message = (
        F.when(
            F.col("issue_type") == "missing_data",
            F.concat(
                F.col("dataset"),
                F.lit(" → `"),
                F.col("column_name"),
                F.lit("`: "),
                F.col("missing_percentage").cast("string"),
                F.lit("% missing ("),
                F.col("issue_count").cast("string"),
                F.lit(" records)"),
            ),
        )
        .when(
            F.col("issue_type") == "duplicates",
            F.concat(
                F.col("dataset"),
                F.lit(" → Duplicates in `"),
                F.col("column_name"),
                F.lit("`: "),
                F.col("issue_count").cast("string"),
                F.lit(" rows (e.g., "),
                F.coalesce(F.col("affected_values"), F.lit("")),
                F.lit(")"),
            ),
        )
        .otherwise(
            F.concat(F.col("dataset"), F.lit(" → "), F.col("issue_count").cast("string"), F.lit(" deals have multiple work orders"))
        )
    )
    # The issue table has at most a few rows per column, so a global window is bounded.
    seq = F.row_number().over(Window.orderBy("_block", "_pos"))
    numbered = issues.select(
        seq.cast("int").alias("seq"),
        severity_rank.cast("int").alias("severity_rank"),
        *ISSUE_COLUMNS,
        message.alias("message"),
    )
    return numbered.orderBy("severity_rank", "seq")


def column_mapping_check(
    board_columns: DataFrame,
    deal_mapping: Mapping[str, str] = DEAL_MAPPING,
    order_mapping: Mapping[str, str] = ORDER_MAPPING,
) -> DataFrame:
    """Check each mapped target's cell id against its board's column catalogue.

    status is 'missing' when the board has no such column, 'type_mismatch'
    when a date target's type does not contain 'date' or a money target's type
    is not 'numbers', else 'ok'.  Ids match exactly.
    """
    spark = board_columns.sparkSession
    rows = [(DEALS_BOARD, t, c) for t, c in deal_mapping.items()] + [
        (WORK_ORDERS_BOARD, t, c) for t, c in order_mapping.items()
    ]
    schema = T.StructType(
        [T.StructField("board", T.StringType()), T.StructField("target_column", T.StringType()), T.StructField("column_id", T.StringType())]
    )
    # The mapping holds one row per configured target, a fixed small list.
    mapping = F.broadcast(spark.createDataFrame(rows, schema))
    catalogue = board_columns.select("board", "column_id", F.col("type").alias("catalogue_type"))
    joined = mapping.join(catalogue, on=["board", "column_id"], how="left")
    t = F.col("catalogue_type")
    target = F.col("target_column")
    status = (
        F.when(t.isNull(), F.lit("missing"))
        .when(target.isin(*DATE_COLUMNS) & (F.instr(t, "date") == 0), F.lit("type_mismatch"))
        .when(target.isin(*MONEY_COLUMNS) & (t != F.lit("numbers")), F.lit("type_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("board", "target_column", "column_id", "catalogue_type", status.alias("status"))
