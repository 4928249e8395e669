"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a full query over the landed tables, registered as views
named ``board_pages``, ``deal_items``, ``order_items`` and ``board_columns``.
The tests run them in DuckDB and compare with the Spark jobs.  Cleaning is
written out once (``DEALS_SQL``, ``WORK_ORDERS_SQL``) and shared by the
queries as common table expressions.
"""

from __future__ import annotations

from dealflow.schemas import (
    DEAL_DATE_COLUMNS,
    DEAL_MAPPING,
    DEAL_TRIMMED_COLUMNS,
    DEALS_COLUMNS,
    ORDER_DATE_COLUMNS,
    ORDER_MAPPING,
    ORDER_MONEY_COLUMNS,
    WORK_ORDERS_COLUMNS,
)

# Unicode whitespace as stripped by cleaning.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _cell_value(c: str) -> str:
    return (
        f"CASE WHEN coalesce(contains({c}.type, 'date'), false) AND coalesce(json_valid({c}.value), false) "
        f"AND coalesce(list_contains(try(json_keys({c}.value)), 'date'), false) "
        f"THEN json_extract_string({c}.value, '$.date') ELSE nullif({c}.text, '') END"
    )


def _date(s: str) -> str:
    num = f"TRY_CAST({s} AS DOUBLE)"
    return f"""CASE
  WHEN {s} IS NULL THEN NULL
  WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN
    CASE WHEN {num} > -693594 AND {num} < 2958466 THEN CAST(DATE '1899-12-30' + CAST(trunc({num}) AS INTEGER) AS TIMESTAMP) END
  WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?)?( ?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?))?')
    THEN TRY_CAST(regexp_extract({s}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?)?)', 1) AS TIMESTAMP)
  WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN coalesce(try_strptime({s}, '%m/%d/%Y'), try_strptime({s}, '%d/%m/%Y'))
  WHEN regexp_full_match({s}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN try_strptime({s}, '%Y/%m/%d')
  WHEN regexp_full_match({s}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN coalesce(try_strptime({s}, '%m-%d-%Y'), try_strptime({s}, '%d-%m-%Y'))
  WHEN regexp_full_match({s}, '[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}') THEN try_strptime({s}, '%d %b %Y')
  WHEN regexp_full_match({s}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN try_strptime({s}, '%d-%b-%Y')
  WHEN regexp_full_match({s}, '[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}') THEN try_strptime({s}, '%b %d, %Y')
  WHEN regexp_full_match({s}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}') THEN try_strptime({s}, '%B %d, %Y')
END"""


def _money(s: str) -> str:
    return f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({s} AS DECIMAL(18,4)) END"


def _label(v: str) -> str:
    return f"CASE WHEN {v} IS NULL OR {v} = '' THEN NULL ELSE {_strip(v)} END"


def _probability(v: str) -> str:
    k = f"lower({_strip(v)})"
    return (
        f"CASE WHEN {v} IS NULL THEN 'Unknown' WHEN {k} = 'high' THEN 'High' WHEN {k} IN ('medium', 'med') THEN 'Medium' "
        f"WHEN {k} = 'low' THEN 'Low' WHEN {k} = '' THEN 'Unknown' ELSE {v} END"
    )


def _current_raw(table: str, mapping: dict[str, str], as_of: str | None = None) -> str:
    cells = ",\n    ".join(f"list_filter(column_values, lambda x: x.id = '{cid}')[1] AS c_{t}" for t, cid in mapping.items())
    values = ",\n  ".join(f"{_cell_value('c_' + t)} AS {t}" for t in mapping)
    where = f"WHERE fetched_at <= {as_of}" if as_of else ""
    return f"""SELECT row_ord, item_id, name, {values}
FROM (
  SELECT page_id * 1000 + pos AS row_ord, item_id, name, state,
    {cells}
  FROM {table} {where}
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
) WHERE state = 'active'"""


def deals_sql(as_of: str | None = None) -> str:
    """The typed deals table (current active items), optionally as of a past moment."""
    typed = {
        "row_ord": "row_ord",
        "item_id": "item_id",
        "deal_code": "name",
        "deal_status": "deal_status",
        "closure_probability": _probability("closure_probability"),
        "deal_value": _money(_strip("deal_value")),
        "deal_stage": "deal_stage",
    }
    for c in DEAL_DATE_COLUMNS:
        typed[c] = _date(_strip(c))
    for c in DEAL_TRIMMED_COLUMNS:
        typed[c] = _label(c)
    cols = ",\n  ".join(f"{typed[c]} AS {c}" for c in DEALS_COLUMNS)
    return f"SELECT {cols}\nFROM ({_current_raw('deal_items', DEAL_MAPPING, as_of)})"


def work_orders_sql() -> str:
    """The typed work-orders table (current active items)."""
    typed = {c: c for c in WORK_ORDERS_COLUMNS}
    typed["deal_code"] = _label("name")
    for c in ORDER_DATE_COLUMNS:
        typed[c] = _date(_strip(c))
    for c in ORDER_MONEY_COLUMNS:
        typed[c] = _money(_strip(c))
    for c in ("customer_code", "sector", "type_of_work"):
        typed[c] = _label(c)
    cols = ",\n  ".join(f"{typed[c]} AS {c}" for c in WORK_ORDERS_COLUMNS)
    return f"SELECT {cols}\nFROM ({_current_raw('order_items', ORDER_MAPPING)})"


DEALS_SQL = deals_sql()
WORK_ORDERS_SQL = work_orders_sql()

# Latest fetch time of any landed item: the moment the jobs measure ages from.
AS_OF_SQL = "(SELECT max(fetched_at) FROM (SELECT fetched_at FROM deal_items UNION ALL SELECT fetched_at FROM order_items))"
PREVIOUS_DEAL_FETCH_SQL = "(SELECT max(fetched_at) FROM deal_items WHERE fetched_at < (SELECT max(fetched_at) FROM deal_items))"


def _days(a: str, b: str) -> str:
    return f"CAST(floor(date_diff('microsecond', {a}, {b}) / 86400000000.0) AS BIGINT)"


def _with(body: str) -> str:
    return f"WITH deals AS ({DEALS_SQL}),\nwork_orders AS ({WORK_ORDERS_SQL})\n{body}"


_ROLLUP_BODY = "SELECT deal_code, " + ", ".join(
    f"CAST(coalesce(sum({c}), 0) AS DOUBLE) AS {c}"
    if c in ORDER_MONEY_COLUMNS
    else f"arg_min({c}, row_ord) FILTER (WHERE {c} IS NOT NULL) AS {c}"
    for c in WORK_ORDERS_COLUMNS
    if c not in ("row_ord", "deal_code")
) + " FROM work_orders WHERE deal_code IS NOT NULL GROUP BY deal_code"

ROLLUP_WORK_ORDERS_SQL = _with(_ROLLUP_BODY)

JOIN_DEALS_ORDERS_SQL = _with(
    f"""SELECT d.row_ord, d.item_id AS item_id_deal, d.deal_code, d.owner_code, d.client_code, d.deal_status, d.close_date,
  d.closure_probability, d.deal_value, d.tentative_close_date, d.deal_stage, d.product_deal, d.sector AS sector_deal, d.created_date,
  r.item_id AS item_id_order, r.customer_code, r.serial_number, r.nature_of_work, r.execution_status, r.data_delivery_date, r.po_date,
  r.document_type, r.sector AS sector_order, r.type_of_work, r.amount_excl_gst, r.amount_incl_gst, r.billed_value_excl_gst,
  r.collected_amount, r.project_stage
FROM deals d LEFT JOIN ({_ROLLUP_BODY}) r ON d.deal_code = r.deal_code"""
)

_SECTOR_PERFORMANCE_BODY = f"""SELECT sector_deal AS sector,
  CAST(coalesce(sum(deal_value), 0) AS DOUBLE) AS pipeline_value,
  count(deal_code) AS deal_count,
  CAST(coalesce(sum(b), 0) AS DOUBLE) AS billed_revenue,
  CAST(coalesce(sum(c), 0) AS DOUBLE) AS collected_revenue,
  CASE WHEN count(deal_code) > 0 THEN CAST(coalesce(sum(deal_value), 0) AS DOUBLE) / count(deal_code) END AS avg_deal_size
FROM (SELECT d.sector AS sector_deal, d.deal_code, d.deal_value, r.b, r.c
      FROM deals d LEFT JOIN (SELECT deal_code, sum(billed_value_excl_gst) AS b, sum(collected_amount) AS c
                              FROM work_orders WHERE deal_code IS NOT NULL GROUP BY deal_code) r
      ON d.deal_code = r.deal_code)
WHERE sector_deal IS NOT NULL GROUP BY sector_deal"""

SECTOR_PERFORMANCE_SQL = _with(_SECTOR_PERFORMANCE_BODY)
SECTOR_TOTALS_SQL = _with(
    f"""SELECT count(*) AS sectors_analyzed, coalesce(sum(pipeline_value), 0.0) AS total_pipeline,
  coalesce(sum(billed_revenue), 0.0) AS total_revenue FROM ({_SECTOR_PERFORMANCE_BODY})"""
)

_OWNER_BODY = """SELECT owner_code AS owner, CAST(coalesce(sum(deal_value), 0) AS DOUBLE) AS total_value,
  CAST(sum(deal_value) AS DOUBLE) / count(deal_value) AS avg_deal_size, count(deal_code) AS deal_count
FROM deals WHERE owner_code IS NOT NULL GROUP BY owner_code"""
OWNER_PERFORMANCE_SQL = _with(_OWNER_BODY)
OWNER_WORKLOAD_SQL = _with(
    f"SELECT count(*) AS total_owners, avg(CAST(deal_count AS DOUBLE)) AS avg_deals_per_owner FROM ({_OWNER_BODY})"
)

_WEIGHT = "CASE closure_probability WHEN 'High' THEN 0.8 WHEN 'Medium' THEN 0.5 WHEN 'Low' THEN 0.2 ELSE 0.1 END"

DEAL_VALUE_SUMMARY_SQL = _with(
    """SELECT count(*) AS total_deals, CAST(coalesce(sum(deal_value), 0) AS DOUBLE) AS total_pipeline_value,
  CAST(sum(deal_value) AS DOUBLE) / count(deal_value) AS average_deal_size, count(deal_value) AS values_used FROM deals"""
)
WEIGHTED_DEAL_VALUE_SQL = _with(
    f"SELECT CAST(coalesce(sum(deal_value * {_WEIGHT}), 0) AS DOUBLE) AS weighted_pipeline_value FROM deals"
)
DEAL_ANALYSIS_SQL = _with(
    f"""SELECT count(*) AS total_deals, CAST(coalesce(sum(deal_value), 0) AS DOUBLE) AS total_value,
  CAST(sum(deal_value) AS DOUBLE) / count(deal_value) AS average_deal_size, count(deal_value) AS values_used,
  CAST(coalesce(sum(deal_value * {_WEIGHT}), 0) AS DOUBLE) AS weighted_value FROM deals"""
)
DEALS_BY_STAGE_SQL = _with(
    "SELECT deal_stage, count(*) AS deal_count FROM deals WHERE deal_stage IS NOT NULL GROUP BY deal_stage"
)
DEALS_BY_PROBABILITY_SQL = _with(
    "SELECT closure_probability, count(*) AS deal_count FROM deals GROUP BY closure_probability"
)
MONTHLY_DEAL_TREND_SQL = _with(
    """SELECT CAST(date_trunc('month', close_date) AS DATE) AS month_start,
  strftime(CAST(date_trunc('month', close_date) AS DATE), '%b %Y') AS month_year, count(*) AS deal_count
FROM deals WHERE close_date IS NOT NULL GROUP BY 1, 2"""
)

_REVENUE_BODY = """SELECT count(*) AS total_records,
  CAST(coalesce(sum(billed_value_excl_gst), 0) AS DOUBLE) AS total_billed,
  CAST(coalesce(sum(collected_amount), 0) AS DOUBLE) AS total_collected,
  CAST(coalesce(sum(billed_value_excl_gst), 0) - coalesce(sum(collected_amount), 0) AS DOUBLE) AS total_receivable,
  CASE WHEN coalesce(sum(billed_value_excl_gst), 0) > 0
       THEN 100.0 * CAST(coalesce(sum(collected_amount), 0) AS DOUBLE) / CAST(sum(billed_value_excl_gst) AS DOUBLE) ELSE 0.0 END AS collection_rate,
  count(billed_value_excl_gst) AS billed_values_used, count(collected_amount) AS collected_values_used
FROM work_orders"""
REVENUE_SUMMARY_SQL = _with(_REVENUE_BODY)
REVENUE_ANALYSIS_SQL = REVENUE_SUMMARY_SQL
REVENUE_BY_SECTOR_SQL = _with(
    """SELECT sector, CAST(coalesce(sum(billed_value_excl_gst), 0) AS DOUBLE) AS billed
FROM work_orders WHERE sector IS NOT NULL GROUP BY sector"""
)
MONTHLY_REVENUE_TREND_SQL = _with(
    """SELECT CAST(date_trunc('month', po_date) AS DATE) AS month_start,
  strftime(CAST(date_trunc('month', po_date) AS DATE), '%b %Y') AS month_year,
  CAST(coalesce(sum(billed_value_excl_gst), 0) AS DOUBLE) AS billed
FROM work_orders WHERE po_date IS NOT NULL GROUP BY 1, 2"""
)
QUARTERLY_SECTOR_REVENUE_SQL = _with(
    """SELECT sector, CAST(date_trunc('quarter', po_date) AS DATE) AS quarter_start,
  'Q' || quarter(po_date) || ' ' || year(po_date) AS quarter, count(*) AS work_orders,
  CAST(coalesce(sum(billed_value_excl_gst), 0) AS DOUBLE) AS billed,
  CAST(coalesce(sum(collected_amount), 0) AS DOUBLE) AS collected,
  CAST(coalesce(sum(billed_value_excl_gst), 0) - coalesce(sum(collected_amount), 0) AS DOUBLE) AS receivable
FROM work_orders WHERE sector IS NOT NULL AND po_date IS NOT NULL GROUP BY 1, 2, 3"""
)
RECEIVABLES_BY_CUSTOMER_SQL = _with(
    """SELECT customer_code, count(*) AS work_orders,
  CAST(coalesce(sum(billed_value_excl_gst), 0) AS DOUBLE) AS billed,
  CAST(coalesce(sum(collected_amount), 0) AS DOUBLE) AS collected,
  CAST(coalesce(sum(billed_value_excl_gst), 0) - coalesce(sum(collected_amount), 0) AS DOUBLE) AS receivable,
  CASE WHEN coalesce(sum(billed_value_excl_gst), 0) > 0
       THEN 100.0 * CAST(coalesce(sum(collected_amount), 0) AS DOUBLE) / CAST(sum(billed_value_excl_gst) AS DOUBLE) ELSE 0.0 END AS collection_rate
FROM work_orders WHERE customer_code IS NOT NULL GROUP BY customer_code"""
)

_CONVERSION = """count(*) AS total_deals,
  CAST(count(*) FILTER (WHERE lower(deal_status) = 'won') AS BIGINT) AS won_deals,
  CAST(count(*) FILTER (WHERE lower(deal_status) = 'lost') AS BIGINT) AS lost_deals,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE lower(deal_status) = 'won') / count(*) ELSE 0.0 END AS conversion_rate,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE lower(deal_status) = 'lost') / count(*) ELSE 0.0 END AS loss_rate"""
CONVERSION_RATES_SQL = _with(f"SELECT {_CONVERSION} FROM deals")
SECTOR_CONVERSION_RATES_SQL = _with(f"SELECT sector, {_CONVERSION} FROM deals WHERE sector IS NOT NULL GROUP BY sector")

_CYCLE = f"""avg(CAST({_days('created_date', 'close_date')} AS DOUBLE)) AS avg_cycle_days,
  quantile_cont(CAST({_days('created_date', 'close_date')} AS DOUBLE), 0.5) AS median_cycle_days,
  count(*) AS deals_with_cycle_data"""
DEAL_CYCLE_TIME_SQL = _with(f"SELECT {_CYCLE} FROM deals WHERE created_date IS NOT NULL AND close_date IS NOT NULL")
OPERATIONAL_METRICS_SQL = _with(
    f"""SELECT * FROM (SELECT {_CYCLE} FROM deals WHERE created_date IS NOT NULL AND close_date IS NOT NULL)
CROSS JOIN (SELECT {_CONVERSION} FROM deals)"""
)
MONTHLY_DEAL_VALUE_BY_SECTOR_SQL = _with(
    """SELECT sector, CAST(date_trunc('month', close_date) AS DATE) AS month_start,
  strftime(CAST(date_trunc('month', close_date) AS DATE), '%b %Y') AS month_year, count(*) AS deal_count,
  CAST(coalesce(sum(deal_value), 0) AS DOUBLE) AS total_value
FROM deals WHERE sector IS NOT NULL AND close_date IS NOT NULL GROUP BY 1, 2, 3"""
)
PROBABILITY_CALIBRATION_SQL = _with(
    f"""SELECT closure_probability, count(*) AS closed_deals,
  CAST(count(*) FILTER (WHERE lower({_strip('deal_status')}) = 'won') AS BIGINT) AS won_deals,
  count(*) FILTER (WHERE lower({_strip('deal_status')}) = 'won') / count(*) AS win_share,
  CAST({_WEIGHT} AS DOUBLE) AS assumed_weight
FROM deals WHERE lower({_strip('deal_status')}) IN ('won', 'lost') GROUP BY closure_probability"""
)
TOP_DEALS_SQL = _with(
    """SELECT CAST(row_number() OVER (ORDER BY deal_value DESC NULLS LAST, row_ord) AS INTEGER) AS rank,
  deal_code, client_code, deal_value, closure_probability
FROM deals ORDER BY deal_value DESC NULLS LAST, row_ord LIMIT 5"""
)

_STALLED_BODY = f"""SELECT row_ord, 'Stalled Deal' AS risk_type, deal_code AS id, 'Medium' AS severity,
  'Deal open for ' || age || ' days in stage ''' || coalesce(deal_stage, 'None') || '''' AS message
FROM (SELECT *, coalesce({_days('created_date', AS_OF_SQL)}, 0) AS age FROM deals)
WHERE lower(deal_status) = 'open' AND age > 90"""
_HIGH_VALUE_BODY = """SELECT row_ord, 'High Value Risk' AS risk_type, deal_code AS id, 'High' AS severity,
  'High value deal (' || format('{:,.0f}', CAST(deal_value AS DOUBLE)) || ') with Low probability' AS message
FROM deals WHERE CAST(deal_value AS DOUBLE) > (SELECT quantile_cont(CAST(deal_value AS DOUBLE), 0.75) FROM deals)
  AND closure_probability = 'Low'"""
_COLLECTION_BODY = """SELECT row_ord, 'Collection Risk' AS risk_type, deal_code AS id, 'High' AS severity,
  'Billed ' || format('{:,.0f}', CAST(billed_value_excl_gst AS DOUBLE)) || ' but 0 collected' AS message
FROM work_orders WHERE billed_value_excl_gst > 0 AND collected_amount = 0"""
STALLED_DEALS_SQL = _with(_STALLED_BODY)
HIGH_VALUE_LOW_PROBABILITY_SQL = _with(_HIGH_VALUE_BODY)
COLLECTION_RISKS_SQL = _with(_COLLECTION_BODY)
_REGISTER_BODY = f"""SELECT row_number() OVER (ORDER BY rule, row_ord) AS seq, row_ord, risk_type, id, severity, message
FROM (SELECT 1 AS rule, * FROM ({_STALLED_BODY}) UNION ALL SELECT 2, * FROM ({_HIGH_VALUE_BODY})
      UNION ALL SELECT 3, * FROM ({_COLLECTION_BODY}))"""
RISK_REGISTER_SQL = _with(_REGISTER_BODY)
RISK_ASSESSMENT_SQL = RISK_REGISTER_SQL
RISK_SUMMARY_SQL = _with(
    f"""SELECT count(*) AS total_risks, CAST(count(*) FILTER (WHERE severity = 'High') AS BIGINT) AS high,
  CAST(count(*) FILTER (WHERE severity = 'Medium') AS BIGINT) AS medium,
  CAST(count(*) FILTER (WHERE severity = 'Low') AS BIGINT) AS low FROM ({_REGISTER_BODY})"""
)
OVERDUE_OPEN_DEALS_SQL = _with(
    f"""SELECT row_ord, deal_code, owner_code, tentative_close_date, {_days('tentative_close_date', AS_OF_SQL)} AS days_overdue
FROM deals WHERE lower(deal_status) = 'open' AND tentative_close_date < {AS_OF_SQL}"""
)
ORPHAN_WORK_ORDERS_SQL = _with(
    """SELECT row_ord, item_id, deal_code, billed_value_excl_gst,
  CASE WHEN deal_code IS NULL THEN 'no_code' ELSE 'no_deal' END AS reason
FROM work_orders w WHERE deal_code IS NULL OR NOT EXISTS (SELECT 1 FROM deals d WHERE d.deal_code = w.deal_code)"""
)
JOIN_FANOUT_SQL = _with(
    """SELECT 'Join' AS dataset, 'one_to_many' AS issue_type, 'deal_code' AS column_name, n AS issue_count,
  'Medium' AS severity, n || ' deals have multiple work orders' AS message
FROM (SELECT count(*) AS n FROM (SELECT deal_code FROM work_orders WHERE deal_code IS NOT NULL
      GROUP BY deal_code HAVING count(*) > 1)) WHERE n > 0"""
)


def _duplicates(table: str, dataset: str) -> str:
    return f"""SELECT '{dataset}' AS dataset, 'duplicates' AS issue_type, 'deal_code' AS column_name,
  CAST(sum(n) AS BIGINT) AS issue_count, CAST(NULL AS DOUBLE) AS missing_percentage,
  string_agg(coalesce(deal_code, 'None'), ', ' ORDER BY first) FILTER (WHERE pick <= 5) AS affected_values,
  CASE WHEN sum(n) > 10 THEN 'High' ELSE 'Medium' END AS severity
FROM (SELECT deal_code, count(*) AS n, min(row_ord) AS first, row_number() OVER (ORDER BY min(row_ord)) AS pick
      FROM {table} GROUP BY deal_code HAVING count(*) > 1)
HAVING count(*) > 0"""


DUPLICATE_KEYS_SQL = _with(f"{_duplicates('deals', 'Deals')}\nUNION ALL\n{_duplicates('work_orders', 'Work Orders')}")


def _missing(table: str, dataset: str, columns) -> str:
    parts = "\nUNION ALL ".join(
        f"SELECT {i} AS col_pos, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS total FROM {table}"
        for i, c in enumerate(columns)
    )
    return f"""SELECT '{dataset}' AS dataset, 'missing_data' AS issue_type, column_name, CAST(nulls AS BIGINT) AS issue_count,
  round_even(100.0 * nulls / total, 2) AS missing_percentage, CAST(NULL AS VARCHAR) AS affected_values,
  CASE WHEN 100.0 * nulls / total > 25 THEN 'High' WHEN 100.0 * nulls / total > 10 THEN 'Medium' ELSE 'Low' END AS severity
FROM ({parts}) WHERE total > 0 AND 100.0 * nulls / total > 5"""


MISSING_PROFILE_SQL = _with(
    f"{_missing('deals', 'Deals', DEALS_COLUMNS)}\nUNION ALL\n{_missing('work_orders', 'Work Orders', WORK_ORDERS_COLUMNS)}"
)

BOARD_PAGE_ERRORS_SQL = """SELECT page_id, board, fetch_id, fetched_at, problem,
  CASE WHEN problem = 'errors' THEN array_to_string(error_messages, ', ') END AS message,
  CASE WHEN problem = 'no_board' THEN 'warning' ELSE 'error' END AS severity
FROM (SELECT *, CASE WHEN corrupt_record IS NOT NULL THEN 'corrupt'
                     WHEN coalesce(len(error_messages), 0) > 0 THEN 'errors'
                     WHEN board_count = 0 THEN 'no_board' END AS problem FROM board_pages)
WHERE problem IS NOT NULL"""
BOARD_COLUMNS_SCAN_SQL = "SELECT board, column_id, title, type FROM board_columns"
BOARD_ITEMS_SCAN_SQL = """SELECT DISTINCT ON (board, row_ord) board, row_ord, item_id, name, state, fetched_at, updated_at, column_values
FROM (SELECT 'deals' AS board, page_id * 1000 + pos AS row_ord, * FROM deal_items
      UNION ALL SELECT 'work_orders', page_id * 1000 + pos, * FROM order_items)"""
LANDING_RECONCILIATION_SQL = """WITH landed AS (
  SELECT page_id, count(DISTINCT pos) AS positions_landed, min(item_board) AS item_board
  FROM (SELECT page_id, pos, 'deals' AS item_board FROM deal_items UNION ALL SELECT page_id, pos, 'work_orders' FROM order_items)
  GROUP BY page_id)
SELECT * FROM (
  SELECT coalesce(p.page_id, l.page_id) AS page_id, coalesce(p.board, l.item_board) AS board, p.fetch_id, p.item_count,
    CAST(coalesce(l.positions_landed, 0) AS BIGINT) AS positions_landed,
    CASE WHEN p.page_id IS NULL THEN 'no_page' WHEN p.item_count IS NULL THEN NULL
         WHEN coalesce(l.positions_landed, 0) < p.item_count THEN 'short'
         WHEN coalesce(l.positions_landed, 0) > p.item_count THEN 'excess' END AS status
  FROM board_pages p FULL OUTER JOIN landed l ON p.page_id = l.page_id)
WHERE status IS NOT NULL"""

NORMALIZE_DEALS_SQL = _with("SELECT * FROM deals")
NORMALIZE_WORK_ORDERS_SQL = _with("SELECT * FROM work_orders")
DEALS_AS_OF_SQL = deals_sql(PREVIOUS_DEAL_FETCH_SQL)
ADD_CALENDAR_LABELS_SQL = _with(
    """SELECT item_id, close_date, coalesce(strftime(close_date, '%Y-%m-%d'), '') AS date_text,
  coalesce(strftime(close_date, '%b %Y'), 'Unknown') AS month_year,
  coalesce('Q' || quarter(close_date) || ' ' || year(close_date), 'Unknown') AS quarter FROM deals"""
)
ADD_AGING_SQL = _with(
    f"""SELECT item_id, abs({_days('created_date', 'close_date')}) AS days_between,
  coalesce(tentative_close_date < {AS_OF_SQL}, false) AS is_overdue FROM deals"""
)
FILTER_SECTOR_SQL = _with("SELECT * FROM deals WHERE regexp_matches(lower(sector), 'energy')")
FILTER_STATUS_SQL = _with("SELECT * FROM deals WHERE regexp_matches(lower(deal_status), 'won')")
FILTER_PROBABILITY_SQL = _with("SELECT * FROM deals WHERE lower(closure_probability) = 'high'")
FILTER_OWNER_SQL = _with("SELECT * FROM deals WHERE regexp_matches(lower(owner_code), 'own-01')")
FILTER_DATE_RANGE_SQL = _with(
    "SELECT * FROM deals WHERE close_date >= TIMESTAMP '2025-01-01 00:00:00' AND close_date <= TIMESTAMP '2025-12-31 00:00:00'"
)
APPLY_FILTERS_SQL = _with(
    """SELECT * FROM deals WHERE regexp_matches(lower(sector), 'energy') AND regexp_matches(lower(deal_status), 'open|won')
  AND close_date >= TIMESTAMP '2024-01-01 00:00:00' AND close_date <= TIMESTAMP '2026-12-31 00:00:00'"""
)


_SCAN_BODY = BOARD_ITEMS_SCAN_SQL


def _extract_cells_body() -> str:
    parts = []
    for board, mapping in (("deals", DEAL_MAPPING), ("work_orders", ORDER_MAPPING)):
        cells = ", ".join(f"list_filter(column_values, lambda x: x.id = '{cid}')[1] AS c_{t}" for t, cid in mapping.items())
        values = ", ".join(f"{_cell_value('c_' + t)} AS {t}" for t in mapping)
        names = ", ".join(mapping)
        parts.append(
            f"""SELECT board, row_ord, target_column, value FROM (
  SELECT board, row_ord, {values} FROM (SELECT board, row_ord, {cells} FROM scan WHERE board = '{board}')
) UNPIVOT INCLUDE NULLS (value FOR target_column IN ({names}))"""
        )
    return f"WITH scan AS ({_SCAN_BODY}),\ncells AS ({parts[0]}\nUNION ALL\n{parts[1]})\n"


_CELLS = _extract_cells_body()
EXTRACT_CELLS_SQL = _CELLS + "SELECT board, row_ord, target_column, value FROM cells"
NORMALIZE_DATES_SQL = _CELLS + (
    "SELECT board, row_ord, target_column, value, " + _date(_strip("value")) + " AS parsed FROM cells "
    "WHERE target_column IN ('close_date', 'tentative_close_date', 'created_date', 'data_delivery_date', 'po_date')"
)
COERCE_NUMBERS_SQL = _CELLS + (
    "SELECT board, row_ord, target_column, value, " + _money(_strip("value")) + " AS number FROM cells "
    "WHERE target_column IN ('deal_value', 'amount_excl_gst', 'amount_incl_gst', 'billed_value_excl_gst', 'collected_amount')"
)
CLEAN_TEXT_SQL = _CELLS + (
    "SELECT board, row_ord, target_column, value, " + _label("value") + " AS cleaned FROM ("
    "SELECT * FROM cells WHERE (board = 'deals' AND target_column IN ('owner_code', 'client_code', 'product_deal', 'sector')) "
    "OR (board = 'work_orders' AND target_column IN ('customer_code', 'sector', 'type_of_work')) "
    "UNION ALL SELECT board, row_ord, 'deal_code', name FROM scan WHERE board = 'work_orders')"
)
STANDARDIZE_PROBABILITY_SQL = _CELLS + (
    "SELECT row_ord, value, " + _probability("value") + " AS probability FROM cells "
    "WHERE board = 'deals' AND target_column = 'closure_probability'"
)


def _rejects(board: str, table: str, mapping, dates, money) -> str:
    raw = _current_raw(table, mapping)
    checks = " UNION ALL ".join(
        f"SELECT item_id, '{c}' AS column_name, {c} AS raw_value, "
        f"{_date(_strip(c)) if c in dates else _money(_strip(c))} IS NULL AS bad FROM raw"
        for c in list(dates) + list(money)
    )
    return f"""SELECT '{board}' AS board, item_id, column_name, raw_value FROM (
  WITH raw AS ({raw}) {checks}
) WHERE raw_value IS NOT NULL AND {_strip('raw_value')} <> '' AND bad"""


CLEANING_REJECTS_SQL = (
    _rejects("deals", "deal_items", DEAL_MAPPING, DEAL_DATE_COLUMNS, ("deal_value",))
    + "\nUNION ALL\n"
    + _rejects("work_orders", "order_items", ORDER_MAPPING, ORDER_DATE_COLUMNS, ORDER_MONEY_COLUMNS)
)

_MAPPING_ROWS = ", ".join(
    [f"('deals', '{t}', '{c}')" for t, c in DEAL_MAPPING.items()] + [f"('work_orders', '{t}', '{c}')" for t, c in ORDER_MAPPING.items()]
)
COLUMN_MAPPING_CHECK_SQL = f"""SELECT m.board, m.target_column, m.column_id, c.type AS catalogue_type,
  CASE WHEN c.type IS NULL THEN 'missing'
       WHEN m.target_column IN ('close_date', 'tentative_close_date', 'created_date', 'data_delivery_date', 'po_date')
            AND NOT contains(c.type, 'date') THEN 'type_mismatch'
       WHEN m.target_column IN ('deal_value', 'amount_excl_gst', 'amount_incl_gst', 'billed_value_excl_gst', 'collected_amount')
            AND c.type <> 'numbers' THEN 'type_mismatch'
       ELSE 'ok' END AS status
FROM (VALUES {_MAPPING_ROWS}) m(board, target_column, column_id)
LEFT JOIN board_columns c ON c.board = m.board AND c.column_id = m.column_id"""

CURRENT_ITEMS_SQL = """SELECT board, item_id, name, fetched_at, updated_at, versions, column_values FROM (
  SELECT *, count(DISTINCT fetched_at) OVER (PARTITION BY board, item_id) AS versions,
    row_number() OVER (PARTITION BY board, item_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
  FROM (SELECT 'deals' AS board, * FROM deal_items UNION ALL SELECT 'work_orders', * FROM order_items))
WHERE rn = 1 AND state = 'active'"""

_STATUS_VERSIONS = f"""SELECT item_id, fetched_at, status FROM (
  SELECT item_id, fetched_at, {_cell_value("list_filter(column_values, lambda x: x.id = '" + DEAL_MAPPING["deal_status"] + "')[1]")} AS status,
    row_number() OVER (PARTITION BY item_id, fetched_at ORDER BY page_id DESC, pos DESC) AS rn FROM deal_items) WHERE rn = 1"""
DEAL_STATUS_HISTORY_SQL = f"""SELECT item_id, fetched_at AS valid_from, status,
  lead(fetched_at) OVER (PARTITION BY item_id ORDER BY fetched_at) AS valid_to,
  lead(fetched_at) OVER (PARTITION BY item_id ORDER BY fetched_at) IS NULL AS is_current
FROM (SELECT *, lag(status) OVER (PARTITION BY item_id ORDER BY fetched_at) AS prev,
        lag(fetched_at) OVER (PARTITION BY item_id ORDER BY fetched_at) AS prev_at FROM ({_STATUS_VERSIONS}))
WHERE prev_at IS NULL OR prev IS DISTINCT FROM status"""

DEAL_CHANGES_BETWEEN_SQL = f"""WITH b AS ({deals_sql(PREVIOUS_DEAL_FETCH_SQL)}),
a AS ({deals_sql("(SELECT max(fetched_at) FROM deal_items)")})
SELECT * FROM (
  SELECT coalesce(a.item_id, b.item_id) AS item_id,
    CASE WHEN b.item_id IS NULL THEN 'added' WHEN a.item_id IS NULL THEN 'removed'
         WHEN a.deal_status IS DISTINCT FROM b.deal_status OR a.closure_probability IS DISTINCT FROM b.closure_probability
           OR a.deal_value IS DISTINCT FROM b.deal_value OR a.deal_stage IS DISTINCT FROM b.deal_stage
           OR a.close_date IS DISTINCT FROM b.close_date THEN 'changed' END AS change_type,
    coalesce(a.deal_code, b.deal_code) AS deal_code, b.deal_status AS status_before, a.deal_status AS status_after,
    b.deal_value AS value_before, a.deal_value AS value_after
  FROM b FULL OUTER JOIN a ON a.item_id = b.item_id)
WHERE change_type IS NOT NULL"""


def _critical(table: str, analysis: str, fields) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{f}' AS field, count(*) FILTER (WHERE {f} IS NULL) AS nulls, count(*) AS total FROM {table}" for f in fields
    )
    return f"""SELECT '{analysis}' AS analysis, field, CAST(nulls AS BIGINT) AS null_count, CAST(total AS BIGINT) AS total_records,
  CASE WHEN 100.0 * nulls / total > 10 THEN field || ': ' || format('{{:.1f}}', 100.0 * nulls / total) || '% missing (' || nulls || ' records)' END AS warning
FROM ({parts}) WHERE nulls > 0"""


CRITICAL_FIELD_NULLS_SQL = _with(
    _critical("deals", "pipeline", ("deal_value", "closure_probability", "deal_stage", "close_date"))
    + "\nUNION ALL\n"
    + _critical("work_orders", "revenue", ("billed_value_excl_gst", "collected_amount", "po_date"))
)


def _positioned_missing(table: str, dataset: str, columns, block: int) -> str:
    return f"SELECT *, {block} AS blk, list_position({list(columns)}, column_name) AS pos FROM ({_missing(table, dataset, columns)})"


QUALITY_REPORT_SQL = _with(
    f"""SELECT CAST(row_number() OVER (ORDER BY blk, pos) AS INTEGER) AS seq,
  CAST(CASE severity WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END AS INTEGER) AS severity_rank,
  dataset, issue_type, column_name, issue_count, missing_percentage, affected_values, severity,
  CASE issue_type
    WHEN 'missing_data' THEN dataset || ' → `' || column_name || '`: ' || CAST(missing_percentage AS VARCHAR) || '% missing (' || issue_count || ' records)'
    WHEN 'duplicates' THEN dataset || ' → Duplicates in `' || column_name || '`: ' || issue_count || ' rows (e.g., ' || affected_values || ')'
    ELSE dataset || ' → ' || issue_count || ' deals have multiple work orders' END AS message
FROM (
  SELECT *, 0 AS blk, 0 AS pos FROM ({_duplicates('deals', 'Deals')})
  UNION ALL {_positioned_missing('deals', 'Deals', DEALS_COLUMNS, 1)}
  UNION ALL SELECT *, 2, 0 FROM ({_duplicates('work_orders', 'Work Orders')})
  UNION ALL {_positioned_missing('work_orders', 'Work Orders', WORK_ORDERS_COLUMNS, 3)}
  UNION ALL SELECT 'Join', 'one_to_many', 'deal_code', n, CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR), 'Medium', 4, 0
    FROM (SELECT count(*) AS n FROM (SELECT deal_code FROM work_orders WHERE deal_code IS NOT NULL GROUP BY deal_code HAVING count(*) > 1)) WHERE n > 0
)"""
)

OWNER_RISK_EXPOSURE_SQL = _with(
    f"""SELECT owner, CAST(count(*) FILTER (WHERE risk_type = 'Stalled Deal') AS BIGINT) AS stalled_deals,
  CAST(count(*) FILTER (WHERE risk_type = 'High Value Risk') AS BIGINT) AS high_value_risks,
  CAST(count(*) FILTER (WHERE risk_type = 'Collection Risk') AS BIGINT) AS collection_risks,
  CAST(count(*) AS BIGINT) AS total_risks
FROM (
  SELECT d.owner_code AS owner, r.risk_type FROM ({_STALLED_BODY} UNION ALL {_HIGH_VALUE_BODY}) r JOIN deals d ON d.row_ord = r.row_ord
  UNION ALL
  SELECT o.owner_code, r.risk_type FROM ({_COLLECTION_BODY}) r
  JOIN (SELECT DISTINCT deal_code, owner_code FROM deals WHERE deal_code IS NOT NULL AND owner_code IS NOT NULL) o ON o.deal_code = r.id
) WHERE owner IS NOT NULL GROUP BY owner"""
)

SNAPSHOT_REFRESH_SQL = _with(
    f"""SELECT 'deals' AS table_name, (SELECT count(*) FROM deals) AS row_count, {AS_OF_SQL} AS last_updated
UNION ALL SELECT 'work_orders', (SELECT count(*) FROM work_orders), {AS_OF_SQL}
UNION ALL SELECT 'combined', (SELECT count(*) FROM deals), {AS_OF_SQL}
UNION ALL SELECT 'quality', (SELECT count(*) FROM ({QUALITY_REPORT_SQL[QUALITY_REPORT_SQL.index('SELECT CAST(row_number()'):]})), {AS_OF_SQL}"""
)

_ALERT_VERSIONS = f"""SELECT item_id, fetched_at, {_label("name")} AS deal_code, billed,
  coalesce(billed > 0 AND collected = 0, false) AS q
FROM (SELECT item_id, fetched_at, name,
        {_money(_strip(_cell_value("list_filter(column_values, lambda x: x.id = '" + ORDER_MAPPING["billed_value_excl_gst"] + "')[1]")))} AS billed,
        {_money(_strip(_cell_value("list_filter(column_values, lambda x: x.id = '" + ORDER_MAPPING["collected_amount"] + "')[1]")))} AS collected,
        row_number() OVER (PARTITION BY item_id, fetched_at ORDER BY page_id DESC, pos DESC) AS rn
      FROM order_items) WHERE rn = 1"""
STREAMING_COLLECTION_ALERTS_SQL = f"""SELECT item_id, fetched_at, deal_code, billed FROM (
  SELECT *, lag(q) OVER (PARTITION BY item_id ORDER BY fetched_at) AS prev_q FROM ({_ALERT_VERSIONS}))
WHERE q AND NOT coalesce(prev_q, false)"""

FETCH_RUN_COMPLETENESS_SQL = """WITH RECURSIVE p AS (
  SELECT *, corrupt_record IS NOT NULL OR coalesce(len(error_messages), 0) > 0 OR coalesce(board_count = 0, false) AS failed FROM board_pages),
succ AS (
  SELECT a.page_id, min(b.page_id) AS nxt FROM p a JOIN p b ON a.fetch_id = b.fetch_id AND a.next_cursor = b.request_cursor
  GROUP BY a.page_id),
starts AS (SELECT fetch_id, min(page_id) AS page_id FROM p WHERE request_cursor IS NULL GROUP BY fetch_id),
walk(fetch_id, page_id) AS (
  SELECT fetch_id, page_id FROM starts
  UNION
  SELECT w.fetch_id, s.nxt FROM walk w JOIN succ s ON s.page_id = w.page_id),
reached AS (
  SELECT w.fetch_id, count(*) AS pages_reached, coalesce(sum(p.item_count), 0) AS items_reached,
    bool_or(s.nxt IS NULL AND p.next_cursor IS NULL) AS chain_ends, bool_or(p.failed) AS failed
  FROM walk w JOIN p ON p.page_id = w.page_id LEFT JOIN succ s ON s.page_id = w.page_id GROUP BY w.fetch_id),
runs AS (SELECT fetch_id, min(board) AS board, count(*) AS pages_landed FROM p GROUP BY fetch_id)
SELECT r.fetch_id, r.board, CAST(r.pages_landed AS BIGINT) AS pages_landed, CAST(coalesce(x.pages_reached, 0) AS BIGINT) AS pages_reached,
  CAST(coalesce(x.items_reached, 0) AS BIGINT) AS items_reached, coalesce(x.chain_ends, false) AS chain_ends,
  coalesce(x.failed, false) AS failed,
  coalesce(x.chain_ends, false) AND NOT coalesce(x.failed, false) AND coalesce(x.pages_reached, 0) = r.pages_landed AS complete
FROM runs r LEFT JOIN reached x ON x.fetch_id = r.fetch_id"""


_AGE = _days("po_date", AS_OF_SQL)
RECEIVABLES_AGING_SQL = _with(
    f"""SELECT aging_bucket, CAST(bucket_order AS INTEGER) AS bucket_order, count(*) AS work_orders,
  CAST(coalesce(sum(billed_value_excl_gst), 0) AS DOUBLE) AS billed,
  CAST(coalesce(sum(collected_amount), 0) AS DOUBLE) AS collected,
  CAST(coalesce(sum(billed_value_excl_gst), 0) - coalesce(sum(collected_amount), 0) AS DOUBLE) AS receivable
FROM (SELECT *,
  CASE WHEN po_date IS NULL THEN 'no PO date' WHEN {_AGE} < 0 THEN 'future' WHEN {_AGE} <= 30 THEN '0-30'
       WHEN {_AGE} <= 60 THEN '31-60' WHEN {_AGE} <= 90 THEN '61-90' WHEN {_AGE} <= 180 THEN '91-180' ELSE 'over 180' END AS aging_bucket,
  CASE WHEN po_date IS NULL THEN 6 WHEN {_AGE} < 0 THEN 0 WHEN {_AGE} <= 30 THEN 1 WHEN {_AGE} <= 60 THEN 2
       WHEN {_AGE} <= 90 THEN 3 WHEN {_AGE} <= 180 THEN 4 ELSE 5 END AS bucket_order
  FROM work_orders)
GROUP BY aging_bucket, bucket_order"""
)


OWNER_PIPELINE_BY_STAGE_SQL = _with(
    """SELECT owner_code AS owner, deal_stage, count(*) AS deal_count,
  CAST(coalesce(sum(deal_value), 0) AS DOUBLE) AS total_value, count(deal_value) AS values_used
FROM deals WHERE owner_code IS NOT NULL AND deal_stage IS NOT NULL GROUP BY owner_code, deal_stage"""
)

_STAGE_VERSIONS = f"""SELECT item_id, fetched_at, stage FROM (
  SELECT item_id, fetched_at, {_cell_value("list_filter(column_values, lambda x: x.id = '" + DEAL_MAPPING["deal_stage"] + "')[1]")} AS stage,
    row_number() OVER (PARTITION BY item_id, fetched_at ORDER BY page_id DESC, pos DESC) AS rn FROM deal_items) WHERE rn = 1"""
STAGE_TRANSITION_COUNTS_SQL = f"""SELECT from_stage, to_stage, count(*) AS moves FROM (
  SELECT lag(stage) OVER (PARTITION BY item_id ORDER BY fetched_at) AS from_stage, stage AS to_stage,
    lag(fetched_at) OVER (PARTITION BY item_id ORDER BY fetched_at) AS prev_at FROM ({_STAGE_VERSIONS}))
WHERE prev_at IS NOT NULL AND from_stage IS DISTINCT FROM to_stage GROUP BY from_stage, to_stage"""


STAGE_DWELL_TIME_SQL = f"""SELECT deal_stage,
  median(date_diff('microsecond', valid_from, valid_to) / 86400000000.0) AS median_days,
  count(valid_to) AS completed_stays, count(*) - count(valid_to) AS open_stays
FROM (SELECT stage AS deal_stage, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY item_id ORDER BY fetched_at) AS valid_to
  FROM (SELECT *, lag(stage) OVER w AS before, lag(fetched_at) OVER w AS before_at FROM ({_STAGE_VERSIONS})
    WINDOW w AS (PARTITION BY item_id ORDER BY fetched_at))
  WHERE before_at IS NULL OR before IS DISTINCT FROM stage)
WHERE deal_stage IS NOT NULL GROUP BY deal_stage"""

ORPHAN_REMATCHES_SQL = _with(
    f"""SELECT w.row_ord, w.item_id, w.deal_code, w.billed_value_excl_gst, count(*) AS matching_deals, arg_min(d.deal_code, d.row_ord) AS matched_code
FROM work_orders w JOIN deals d ON lower({_strip('w.deal_code')}) = lower({_strip('d.deal_code')})
WHERE {_strip('w.deal_code')} != '' AND w.deal_code NOT IN (SELECT deal_code FROM deals WHERE deal_code IS NOT NULL)
GROUP BY ALL"""
)


def _cell_usage(board: str, table: str) -> str:
    return f"""SELECT '{board}' AS board, column_id, count(*) AS items_with_cell, count(*) FILTER (first_text != '') AS items_filled,
  count(*) FILTER (cells > 1) AS items_repeated
FROM (SELECT item_id, c.id AS column_id, count(*) AS cells, coalesce(arg_min_null(c.text, i), '') AS first_text
  FROM (SELECT item_id, unnest(column_values) AS c, generate_subscripts(column_values, 1) AS i FROM (
    SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1)
    WHERE state = 'active')
  WHERE c.id IS NOT NULL GROUP BY item_id, c.id) GROUP BY column_id"""


_TARGETS = ", ".join(
    f"('{board}', '{cell_id}', '{target}')"
    for board, mapping in (("deals", DEAL_MAPPING), ("work_orders", ORDER_MAPPING))
    for target, cell_id in mapping.items()
)
CELL_USAGE_PROFILE_SQL = f"""SELECT board, column_id, title, type AS catalogue_type, target_column,
  coalesce(items_with_cell, 0) AS items_with_cell, coalesce(items_filled, 0) AS items_filled, coalesce(items_repeated, 0) AS items_repeated
FROM (SELECT DISTINCT board, column_id, title, type FROM board_columns)
FULL JOIN ({_cell_usage('deals', 'deal_items')} UNION ALL {_cell_usage('work_orders', 'order_items')}) USING (board, column_id)
LEFT JOIN (VALUES {_TARGETS}) t(board, column_id, target_column) USING (board, column_id)"""

# Deals as they stood at the start of each month and of the next, compared item by item.
OPEN_VALUE_BRIDGE_SQL = f"""WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(fetched_at)), date_trunc('month', max(fetched_at)), INTERVAL 1 MONTH)) AS DATE) AS month_start
  FROM deal_items),
edges AS (SELECT month_start AS edge FROM months UNION SELECT CAST(month_start + INTERVAL 1 MONTH AS DATE) FROM months),
standing AS (
  SELECT edge, item_id, lower({_cell_value('status')}) AS status, coalesce({_money(_strip(_cell_value('amount')))}, 0) AS amount
  FROM (SELECT edge, item_id, state, list_filter(column_values, lambda x: x.id = '{DEAL_MAPPING["deal_status"]}')[1] AS status,
      list_filter(column_values, lambda x: x.id = '{DEAL_MAPPING["deal_value"]}')[1] AS amount
    FROM edges JOIN deal_items ON fetched_at < edge
    QUALIFY row_number() OVER (PARTITION BY edge, item_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1)
  WHERE state = 'active'),
pairs AS (
  SELECT m.month_start, b.amount AS b, coalesce(b.status = 'open', false) AS was, a.amount AS a, coalesce(a.status = 'open', false) AS is_open, a.status
  FROM months m CROSS JOIN (SELECT DISTINCT item_id FROM deal_items) i
  LEFT JOIN standing b ON b.edge = m.month_start AND b.item_id = i.item_id
  LEFT JOIN standing a ON a.edge = m.month_start + INTERVAL 1 MONTH AND a.item_id = i.item_id)
SELECT month_start, coalesce(sum(b) FILTER (was), 0)::DOUBLE AS opening,
  coalesce(sum(a) FILTER (is_open AND NOT was), 0)::DOUBLE AS added,
  coalesce(sum(a - b) FILTER (is_open AND was AND a > b), 0)::DOUBLE AS increased,
  coalesce(sum(b - a) FILTER (is_open AND was AND a < b), 0)::DOUBLE AS decreased,
  coalesce(sum(b) FILTER (was AND NOT is_open AND status = 'won'), 0)::DOUBLE AS won,
  coalesce(sum(b) FILTER (was AND NOT is_open AND status = 'lost'), 0)::DOUBLE AS lost,
  coalesce(sum(b) FILTER (was AND NOT is_open AND coalesce(status NOT IN ('won', 'lost'), true)), 0)::DOUBLE AS left_otherwise,
  coalesce(sum(a) FILTER (is_open), 0)::DOUBLE AS closing
FROM pairs GROUP BY month_start"""

RESPONSE_ITEMS_SQL = """SELECT response_id, CAST(i - 1 AS INTEGER) AS pos, board, fetched_at, item.id AS item_id, item.name AS name, item.column_values AS column_values
FROM (SELECT response_id, board, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS i
  FROM (SELECT response_id, board, fetched_at, from_json(json_extract(body, '$.data.boards[0].items_page.items'),
      '[{"id":"VARCHAR","name":"VARCHAR","column_values":[{"id":"VARCHAR","text":"VARCHAR","value":"VARCHAR","type":"VARCHAR"}]}]') AS items
    FROM (SELECT * FROM board_responses WHERE json_valid(body))
    WHERE NOT coalesce(list_contains(json_keys(body), 'errors'), false)))"""


def reference_queries() -> dict[str, str]:
    """Query name to reference SQL, for the queries whose result SQL states exactly."""
    return {
        "normalize_deals": NORMALIZE_DEALS_SQL,
        "normalize_work_orders": NORMALIZE_WORK_ORDERS_SQL,
        "deals_as_of": DEALS_AS_OF_SQL,
        "add_calendar_labels": ADD_CALENDAR_LABELS_SQL,
        "add_aging": ADD_AGING_SQL,
        "filter_sector": FILTER_SECTOR_SQL,
        "filter_status": FILTER_STATUS_SQL,
        "filter_probability": FILTER_PROBABILITY_SQL,
        "filter_owner": FILTER_OWNER_SQL,
        "filter_date_range": FILTER_DATE_RANGE_SQL,
        "apply_filters": APPLY_FILTERS_SQL,
        "rollup_work_orders": ROLLUP_WORK_ORDERS_SQL,
        "join_deals_orders": JOIN_DEALS_ORDERS_SQL,
        "orphan_work_orders": ORPHAN_WORK_ORDERS_SQL,
        "sector_performance": SECTOR_PERFORMANCE_SQL,
        "sector_analysis": SECTOR_PERFORMANCE_SQL,
        "sector_totals": SECTOR_TOTALS_SQL,
        "owner_performance": OWNER_PERFORMANCE_SQL,
        "resource_utilization": OWNER_PERFORMANCE_SQL,
        "owner_workload": OWNER_WORKLOAD_SQL,
        "deal_value_summary": DEAL_VALUE_SUMMARY_SQL,
        "weighted_deal_value": WEIGHTED_DEAL_VALUE_SQL,
        "deal_analysis": DEAL_ANALYSIS_SQL,
        "deals_by_stage": DEALS_BY_STAGE_SQL,
        "deals_by_probability": DEALS_BY_PROBABILITY_SQL,
        "monthly_deal_trend": MONTHLY_DEAL_TREND_SQL,
        "revenue_summary": REVENUE_SUMMARY_SQL,
        "revenue_analysis": REVENUE_ANALYSIS_SQL,
        "revenue_by_sector": REVENUE_BY_SECTOR_SQL,
        "monthly_revenue_trend": MONTHLY_REVENUE_TREND_SQL,
        "streaming_monthly_revenue": MONTHLY_REVENUE_TREND_SQL,
        "quarterly_sector_revenue": QUARTERLY_SECTOR_REVENUE_SQL,
        "receivables_by_customer": RECEIVABLES_BY_CUSTOMER_SQL,
        "conversion_rates": CONVERSION_RATES_SQL,
        "sector_conversion_rates": SECTOR_CONVERSION_RATES_SQL,
        "deal_cycle_time": DEAL_CYCLE_TIME_SQL,
        "operational_metrics": OPERATIONAL_METRICS_SQL,
        "monthly_deal_value_by_sector": MONTHLY_DEAL_VALUE_BY_SECTOR_SQL,
        "probability_calibration": PROBABILITY_CALIBRATION_SQL,
        "top_deals": TOP_DEALS_SQL,
        "stalled_deals": STALLED_DEALS_SQL,
        "high_value_low_probability": HIGH_VALUE_LOW_PROBABILITY_SQL,
        "collection_risks": COLLECTION_RISKS_SQL,
        "risk_register": RISK_REGISTER_SQL,
        "risk_assessment": RISK_ASSESSMENT_SQL,
        "risk_summary": RISK_SUMMARY_SQL,
        "overdue_open_deals": OVERDUE_OPEN_DEALS_SQL,
        "join_fanout": JOIN_FANOUT_SQL,
        "duplicate_keys": DUPLICATE_KEYS_SQL,
        "missing_profile": MISSING_PROFILE_SQL,
        "streaming_missing_profile": MISSING_PROFILE_SQL,
        "board_page_errors": BOARD_PAGE_ERRORS_SQL,
        "streaming_page_errors": BOARD_PAGE_ERRORS_SQL,
        "board_columns_scan": BOARD_COLUMNS_SCAN_SQL,
        "board_items_scan": BOARD_ITEMS_SCAN_SQL,
        "landing_reconciliation": LANDING_RECONCILIATION_SQL,
        "extract_cells": EXTRACT_CELLS_SQL,
        "normalize_dates": NORMALIZE_DATES_SQL,
        "coerce_numbers": COERCE_NUMBERS_SQL,
        "clean_text": CLEAN_TEXT_SQL,
        "standardize_probability": STANDARDIZE_PROBABILITY_SQL,
        "cleaning_rejects": CLEANING_REJECTS_SQL,
        "column_mapping_check": COLUMN_MAPPING_CHECK_SQL,
        "current_items_upsert": CURRENT_ITEMS_SQL,
        "item_stream_ingest": CURRENT_ITEMS_SQL,
        "deal_status_history": DEAL_STATUS_HISTORY_SQL,
        "deal_changes_between": DEAL_CHANGES_BETWEEN_SQL,
        "critical_field_nulls": CRITICAL_FIELD_NULLS_SQL,
        "quality_report": QUALITY_REPORT_SQL,
        "owner_risk_exposure": OWNER_RISK_EXPOSURE_SQL,
        "snapshot_refresh": SNAPSHOT_REFRESH_SQL,
        # A split load ends with the same tables as a full one.
        "incremental_refresh": SNAPSHOT_REFRESH_SQL,
        "streaming_collection_alerts": STREAMING_COLLECTION_ALERTS_SQL,
        "fetch_run_completeness": FETCH_RUN_COMPLETENESS_SQL,
        "receivables_aging": RECEIVABLES_AGING_SQL,
        "owner_pipeline_by_stage": OWNER_PIPELINE_BY_STAGE_SQL,
        "stage_transition_counts": STAGE_TRANSITION_COUNTS_SQL,
        "stage_dwell_time": STAGE_DWELL_TIME_SQL,
        "orphan_rematches": ORPHAN_REMATCHES_SQL,
        "cell_usage_profile": CELL_USAGE_PROFILE_SQL,
        "open_value_bridge": OPEN_VALUE_BRIDGE_SQL,
        "response_items": RESPONSE_ITEMS_SQL,
    }
