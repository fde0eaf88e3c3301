"""Shared DuckDB SQL used by the tests as an independent statement of the queries.

Each job module keeps, next to its query function, a constant with SQL that
states the same result over the raw export tables registered as views under
their own names.  The common table expressions below decode the raw values
and cut every table to its current version; the per-query constants append
their own CTEs and final SELECT.  Parameters are the job defaults.
"""

from __future__ import annotations

from milestone_billing.functions.decode import UNICODE_WHITESPACE
from milestone_billing.jobs import DEFAULT_AS_OF, DEFAULT_CUTOFF


def _rel_id(c: str) -> str:
    return (f"CASE WHEN {c} <> 'false' THEN "
            f"TRY_CAST(json_extract_string({c}, '$[0]') AS BIGINT) END")


def _rel_name(c: str) -> str:
    return f"CASE WHEN {c} <> 'false' THEN json_extract_string({c}, '$[1]') END"


def _ts(c: str) -> str:
    return f"CASE WHEN {c} <> 'false' THEN TRY_CAST({c} AS TIMESTAMP) END"


def _date(c: str) -> str:
    return f"CASE WHEN {c} <> 'false' THEN TRY_CAST({c} AS DATE) END"


LATEST = "QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1"

DECODED_TASKS = f"""SELECT id, task_type, active, display_name,
    {_rel_id('project_id')} AS project_db_id, {_rel_name('project_id')} AS project_name,
    {_ts('date_from')} AS date_from, {_ts('date_to')} AS date_to,
    {_rel_id('sale_line_id')} AS sale_line_db_id, {_rel_name('sale_line_id')} AS sale_line_name,
    write_date
  FROM project_tasks"""

DECODED_ORDER_LINES = f"""SELECT id, {_rel_id('order_id')} AS order_db_id,
    {_rel_name('order_id')} AS order_name, name, {_ts('create_date')} AS create_date,
    CAST(price_subtotal AS DECIMAL(18,4)) AS price_subtotal,
    {_rel_id('currency_id')} AS currency_db_id, {_rel_name('currency_id')} AS currency_name,
    write_date
  FROM order_lines"""

DECODED_MOVES = f"""SELECT id, name, move_type, state, {_date('invoice_date')} AS invoice_date,
    {_rel_id('partner_id')} AS partner_db_id, {_rel_name('partner_id')} AS partner_name,
    currency_rate, write_date
  FROM moves"""

DECODED_MOVE_LINES = f"""SELECT id, sale_line_ids, {_rel_id('move_id')} AS move_db_id,
    {_rel_name('move_id')} AS move_name, {_date('date')} AS date,
    {_rel_id('currency_id')} AS currency_db_id, {_rel_name('currency_id')} AS currency_name,
    CAST(amount_currency AS DECIMAL(18,4)) AS amount_currency, write_date
  FROM move_lines"""

# Current versions of the four ERP tables, the milestones, and the lines
# with the sale line they credit.
CURRENT_CTES = f"""tasks AS ({DECODED_TASKS} {LATEST}),
sales AS ({DECODED_ORDER_LINES} {LATEST}),
moves_c AS ({DECODED_MOVES} {LATEST}),
lines AS (SELECT *, sale_line_ids[1] AS first_sale_line_id FROM ({DECODED_MOVE_LINES} {LATEST})),
milestones AS (
  SELECT id, display_name AS name,
    coalesce(CAST(date_from AS DATE), DATE '1900-01-01') AS date_from,
    coalesce(CAST(date_to AS DATE), DATE '1900-01-01') AS date_to,
    project_db_id, project_name, sale_line_db_id, sale_line_name, active
  FROM tasks WHERE task_type = 'milestone')"""

LEDGER_CTE = """ledger AS (
  SELECT m.sale_line_db_id, m.id, m.name, m.date_from, m.date_to, m.project_db_id,
    m.project_name, m.sale_line_name, s.create_date, s.price_subtotal AS sale_price_subtotal,
    s.currency_name AS sale_currency_name, strftime(s.create_date, '%m-%Y') AS sale_month,
    l.date AS invoice_date, l.currency_name AS invoice_currency_name, mv.currency_rate,
    -l.amount_currency AS invoice_amount, strftime(l.date, '%m-%Y') AS invoice_month
  FROM milestones m
  LEFT JOIN sales s ON s.id = m.sale_line_db_id
  LEFT JOIN lines l ON l.first_sale_line_id = m.sale_line_db_id
  LEFT JOIN moves_c mv ON mv.id = l.move_db_id AND mv.move_type IN ('out_invoice', 'out_refund'))"""


def backlog_ctes(cutoff: str = DEFAULT_CUTOFF, as_of: str = DEFAULT_AS_OF,
                 ledger: str = "ledger") -> str:
    """CTEs ``kept`` (filtered ledger rows), ``groups`` (all measured groups) and
    ``backlog`` (groups left to invoice) over the ledger CTE named ``ledger``."""
    return f"""kept AS (
  SELECT * FROM {ledger}
  WHERE date_to >= DATE '{cutoff}'
    AND NOT coalesce(contains(upper(name), 'SOPORTE'), false)
    AND NOT coalesce(contains(upper(project_name), 'EVOLUTIVO'), false)
    AND NOT coalesce(contains(upper(project_name), 'SOPORTE'), false)
    AND sale_price_subtotal IS NOT NULL),
rolled AS (
  SELECT name, project_name, date_from, date_to, sale_currency_name,
    coalesce(invoice_currency_name, '') AS invoice_currency_name,
    max(sale_price_subtotal) AS sale_price_subtotal,
    CAST(sum(coalesce(invoice_amount, 0)) AS DECIMAL(28,4)) AS invoice_amount
  FROM kept
  WHERE name IS NOT NULL AND project_name IS NOT NULL AND sale_currency_name IS NOT NULL
  GROUP BY ALL),
groups AS (
  SELECT *, CAST(sale_price_subtotal - invoice_amount AS DECIMAL(29,4)) AS amount_to_invoice,
    CASE WHEN sale_price_subtotal <> 0
           THEN 1.0 - CAST(invoice_amount AS DOUBLE) / CAST(sale_price_subtotal AS DOUBLE)
         WHEN invoice_amount < 0 THEN CAST('inf' AS DOUBLE)
         WHEN invoice_amount > 0 THEN CAST('-inf' AS DOUBLE) END AS percentage_to_invoice,
    CAST(date_diff('day', DATE '{as_of}', date_to) AS INTEGER) AS days_to_invoice
  FROM rolled),
backlog AS (SELECT * FROM groups WHERE percentage_to_invoice > 0)"""


# DuckDB upper-cases "\u00df" to "\u1e9e" where Spark and Python give "SS".
UPPER_NAME = "replace(upper(name), '\u1e9e', 'SS')"

MESSAGE_EXPR = UPPER_NAME + """ || CASE
    WHEN days_to_invoice < 0 THEN ', queda facturar un '
    WHEN days_to_invoice = 0 THEN ', vence hoy y queda facturar un '
    ELSE ', vence en ' || CAST(days_to_invoice AS VARCHAR) || ' días y queda facturar un ' END
  || regexp_replace(printf('%.2f', percentage_to_invoice * 100), '0$', '') || '%'"""


def sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


STRIP_CHARS = sql_text(UNICODE_WHITESPACE)

LATEST_ROUTES_CTE = """routes_latest AS (
  SELECT project, arg_max_null(webhook, route_seq) AS webhook, count(*) AS rows
  FROM webhook_routes WHERE project IS NOT NULL GROUP BY project)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
