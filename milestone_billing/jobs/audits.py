"""Diagnostics: where invoiced money goes, and which milestones the backlog
cannot price, merges, splits or leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milestone_billing.functions import decode as D
from milestone_billing.functions.measures import (amount_to_invoice, days_to_invoice,
                                                  month_start, percentage_to_invoice)
from milestone_billing.jobs import DEFAULT_AS_OF, DEFAULT_CUTOFF
from milestone_billing.jobs.reference_sql import (CURRENT_CTES, LEDGER_CTE, backlog_ctes,
                                                  with_ctes)
from milestone_billing.operators.aggregates import credited_totals, referenced_sale_lines as ref_op
from milestone_billing.operators.filters import fill_uninvoiced, keep_outstanding
from milestone_billing.operators.joins import lines_for_sales as lines_for_sales_op
from milestone_billing.operators.scans import (CUSTOMER_MOVE_TYPES, scan_invoice_lines,
                                               scan_milestones, scan_sale_lines)
from milestone_billing.operators.versions import first_versions, latest_versions
from milestone_billing.plans.backlog import backlog_from_exports, backlog_ledger
from milestone_billing.plans.inputs import Exports
from milestone_billing.plans.ledger import milestone_credits
from milestone_billing.schemas import BACKLOG_KEYS

MONEY = T.DecimalType(18, 4)
D28 = T.DecimalType(28, 4)


def _referenced(exports: Exports) -> DataFrame:
    return ref_op(scan_milestones(exports.current("project_tasks")))


def _matches(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Per line id: positions (0-based) of list elements that are in ``keys``."""
    pairs = lines.select(F.col("id").alias("line_id"),
                         F.posexplode("sale_line_ids").alias("pos", "sale_line_db_id"))
    return pairs.join(keys, "sale_line_db_id", "inner")


def referenced_sale_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Distinct sale line ids that current milestones point to."""
    return _referenced(Exports(spark, export_dir))


def lines_for_sales(spark: SparkSession, export_dir: str) -> DataFrame:
    """Current invoice lines naming any referenced sale line, raw values, each once."""
    exports = Exports(spark, export_dir)
    raw_current = latest_versions(exports.raw("move_lines"))
    hits = lines_for_sales_op(raw_current, _referenced(exports))
    return hits.select("id", "sale_line_ids", "move_id", "date", "currency_id",
                       "amount_currency",
                       D.first_sale_line("sale_line_ids").alias("first_sale_line_id"))


def uncredited_invoice_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Fetched lines whose first sale line belongs to no milestone, so no one is credited."""
    exports = Exports(spark, export_dir)
    keys = _referenced(exports)
    lines = exports.current("move_lines").withColumn(
        "first_sale_line_id", D.first_sale_line("sale_line_ids"))
    not_first = lines.join(keys, lines["first_sale_line_id"] == keys["sale_line_db_id"],
                           "left_anti")
    matched = (_matches(not_first, keys).groupBy("line_id")
               .agg(F.array_sort(F.collect_list(F.struct("pos", "sale_line_db_id")))
                    .alias("__m")))
    return (not_first.join(matched, not_first["id"] == matched["line_id"], "inner")
            .select("id", "first_sale_line_id",
                    F.transform("__m", lambda x: x["sale_line_db_id"])
                    .alias("matched_sale_line_ids"),
                    (-F.col("amount_currency")).cast(MONEY).alias("amount")))


def split_invoice_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Current lines naming several sale lines: the one credited and those passed over."""
    lines = Exports(spark, export_dir).current("move_lines")
    n = F.size("sale_line_ids")
    return (lines.where(n >= 2)
            .select("id", D.first_sale_line("sale_line_ids").alias("credited_sale_line_id"),
                    F.slice("sale_line_ids", 2, n - 1).alias("other_sale_line_ids"),
                    n.cast("int").alias("n_sale_lines"),
                    (-F.col("amount_currency")).cast(MONEY).alias("amount")))


def non_customer_move_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Credited lines whose move is missing or not a customer invoice or refund."""
    exports = Exports(spark, export_dir)
    keys = _referenced(exports)
    lines = scan_invoice_lines(exports.current("move_lines"))
    credited = lines.join(keys, lines["first_sale_line_id"] == keys["sale_line_db_id"],
                          "left_semi")
    moves = exports.current("moves").select(F.col("id").alias("__mid"), "move_type", "state")
    joined = credited.join(moves, credited["move_db_id"] == moves["__mid"], "left")
    return (joined.where(F.col("__mid").isNull() | ~F.col("move_type").isin(*CUSTOMER_MOVE_TYPES))
            .select(F.col("line_id").alias("id"), "move_db_id", "move_type", "state",
                    F.col("invoice_amount").cast(MONEY).alias("amount")))


def _groups(spark, export_dir, cutoff, as_of):
    return backlog_from_exports(Exports(spark, export_dir), cutoff, as_of, outstanding=False)


def over_invoiced_milestones(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Backlog groups invoiced in full or beyond (fraction left <= 0 or -Infinity)."""
    return _groups(spark, export_dir, cutoff, as_of).where(F.col("percentage_to_invoice") <= 0)


def zero_subtotal_milestones(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Backlog groups with a zero subtotal and how the fraction rule treats each."""
    outcome = (F.when(F.col("invoice_amount") < 0, "kept_infinite")
               .when(F.col("invoice_amount") == 0, "dropped_undefined")
               .otherwise("dropped_negative_infinite"))
    return (_groups(spark, export_dir, cutoff, as_of).where(F.col("sale_price_subtotal") == 0)
            .select(*BACKLOG_KEYS, "invoice_amount", outcome.alias("outcome")))


def multi_currency_milestones(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                              as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Milestone groups invoiced in two or more currencies."""
    label = ["name", "project_name", "date_from", "date_to", "sale_currency_name"]
    return (_groups(spark, export_dir, cutoff, as_of).groupBy(*label)
            .agg(F.array_sort(F.collect_set("invoice_currency_name")).alias("currencies"))
            .withColumn("n_currencies", F.size("currencies").cast("int"))
            .where(F.col("n_currencies") >= 2))


def merged_label_milestones(spark: SparkSession, export_dir: str,
                            cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Backlog keys reached by several distinct milestones, whose invoices add up."""
    rows = fill_uninvoiced(backlog_ledger(Exports(spark, export_dir), cutoff))
    for k in BACKLOG_KEYS:
        rows = rows.where(F.col(k).isNotNull())
    return (rows.groupBy(*BACKLOG_KEYS)
            .agg(F.array_sort(F.collect_set("id")).alias("milestone_ids"),
                 F.array_sort(F.collect_set("sale_line_db_id")).alias("sale_line_ids"))
            .where(F.size("milestone_ids") >= 2))


def archived_milestone_backlog(spark: SparkSession, export_dir: str,
                               cutoff: str = DEFAULT_CUTOFF,
                               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Backlog rows whose contributing milestones are all archived."""
    rows = fill_uninvoiced(backlog_ledger(Exports(spark, export_dir), cutoff))
    for k in BACKLOG_KEYS:
        rows = rows.where(F.col(k).isNotNull())
    groups = rows.groupBy(*BACKLOG_KEYS).agg(
        F.max("sale_price_subtotal").alias("sale_price_subtotal"),
        F.sum("invoice_amount").cast(D28).alias("invoice_amount"),
        F.bool_and(F.coalesce(~F.col("active"), F.lit(False))).alias("__all_archived"),
        F.count_distinct("id").alias("archived_milestones"))
    kept = keep_outstanding(groups.select(
        "*",
        amount_to_invoice("sale_price_subtotal", "invoice_amount").alias("amount_to_invoice"),
        percentage_to_invoice("sale_price_subtotal", "invoice_amount")
        .alias("percentage_to_invoice"),
        days_to_invoice("date_to", as_of).alias("days_to_invoice")))
    return (kept.where(F.col("__all_archived"))
            .select(*BACKLOG_KEYS, "amount_to_invoice", "days_to_invoice",
                    "archived_milestones"))



def unpriced_milestones(spark: SparkSession, export_dir: str) -> DataFrame:
    """Current milestones without a sale line, or naming one that does not exist."""
    exports = Exports(spark, export_dir)
    tasks = exports.current("project_tasks").where(F.col("task_type") == "milestone")
    sales = exports.current("order_lines").select(F.col("id").alias("__sid"))
    joined = tasks.join(sales, tasks["sale_line_db_id"] == sales["__sid"], "left")
    reason = (F.when(F.col("sale_line_db_id").isNull(), "no_sale_line")
              .when(F.col("__sid").isNull(), "missing_sale_line"))
    return (joined.select("id", F.col("display_name").alias("name"), "project_name",
                          F.col("date_to").cast("date").alias("date_to"), "sale_line_db_id",
                          reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def invoice_coverage_summary(spark: SparkSession, export_dir: str) -> DataFrame:
    """Invoiced money reaching the backlog, and lost, per currency and status."""
    exports = Exports(spark, export_dir)
    keys = _referenced(exports)
    lines = exports.current("move_lines")
    found = _matches(lines, keys).groupBy("line_id").agg(F.min("pos").alias("first_pos"))
    status = (F.when(F.size("sale_line_ids") == 0, "no_sale_line")
              .when(F.col("first_pos") == 0, "credited")
              .when(F.col("first_pos").isNotNull(), "lost_split")
              .otherwise("no_milestone"))
    return (lines.join(found, lines["id"] == found["line_id"], "left")
            .groupBy("currency_name", status.alias("status"))
            .agg(F.sum(-F.col("amount_currency")).cast(D28).alias("amount"),
                 F.count(F.lit(1)).alias("lines")))


def sale_line_balance(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per sale line and invoice currency: subtotal, invoiced and left, by ids."""
    exports = Exports(spark, export_dir)
    totals = credited_totals(scan_invoice_lines(exports.current("move_lines"))
                             .withColumn("invoice_currency_name",
                                         F.coalesce("invoice_currency_name", F.lit(""))))
    sales = scan_sale_lines(exports.current("order_lines"))
    joined = sales.join(totals, sales["sale_line_db_id"] == totals["first_sale_line_id"], "left")
    invoiced = F.coalesce(F.col("invoice_amount"), F.lit(0)).cast(D28)
    return joined.select(
        "sale_line_db_id",
        F.coalesce("invoice_currency_name", F.lit("")).alias("invoice_currency_name"),
        "sale_currency_name", F.col("sale_price_subtotal").alias("subtotal"),
        invoiced.alias("invoiced"), (F.col("sale_price_subtotal") - invoiced).alias("left"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def late_arriving_lines(spark: SparkSession, export_dir: str, lag_days: int = 30) -> DataFrame:
    """Lines whose first version was written more than ``lag_days`` after their date."""
    firsts = first_versions(Exports(spark, export_dir).decoded("move_lines"))
    limit = F.col("date").cast("timestamp") + F.expr(f"INTERVAL {24 * int(lag_days)} HOURS")
    return (firsts.where(F.col("write_date") > limit)
            .select("id", "date", F.col("write_date").alias("first_written"),
                    F.datediff(F.to_date("write_date"), "date").alias("lag"),
                    D.first_sale_line("sale_line_ids").alias("first_sale_line_id")))


def task_due_date_changes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each change of a milestone's due date text from one version to the next."""
    raw = Exports(spark, export_dir).raw("project_tasks")
    versions = raw.where((F.col("task_type") == "milestone") & F.col("id").isNotNull()
                         & F.col("write_date").isNotNull()).select("id", "write_date", "date_to")
    w = Window.partitionBy("id").orderBy("write_date")
    prev = F.lag("date_to").over(w)
    changes = versions.withColumn("__prev", prev).where(
        F.col("__prev").isNotNull() & (F.col("__prev") != F.col("date_to")))
    old_due = D.parse_timestamp("__prev").cast("date")
    new_due = D.parse_timestamp("date_to").cast("date")
    return changes.select("id", "write_date", old_due.alias("old_due"),
                          new_due.alias("new_due"),
                          F.datediff(new_due, old_due).alias("slip_days"))


def partner_invoicing(spark: SparkSession, export_dir: str) -> DataFrame:
    """Amounts credited to milestones per customer and currency, each line once."""
    exports = Exports(spark, export_dir)
    keys = _referenced(exports)
    lines = exports.current("move_lines").withColumn("__first",
                                                     D.first_sale_line("sale_line_ids"))
    credited = lines.join(keys, lines["__first"] == keys["sale_line_db_id"], "left_semi")
    moves = exports.current("moves").select(F.col("id").alias("__mid"), "partner_db_id",
                                            "partner_name")
    return (credited.join(moves, credited["move_db_id"] == moves["__mid"], "left")
            .groupBy("partner_db_id", "partner_name", "currency_name")
            .agg(F.sum(-F.col("amount_currency")).cast(D28).alias("invoiced"),
                 F.count(F.lit(1)).alias("lines")))


def invoice_currency_mismatch(spark: SparkSession, export_dir: str) -> DataFrame:
    """Ledger rows invoiced in a currency other than the sale line's."""
    exports = Exports(spark, export_dir)
    credits = milestone_credits(exports.current("project_tasks"), exports.current("move_lines"),
                                ["invoice_currency_name"])
    sales = scan_sale_lines(exports.current("order_lines")).select("sale_line_db_id",
                                                                   "sale_currency_name")
    return (credits.join(sales, "sale_line_db_id", "inner")
            .where(F.col("invoice_currency_name").isNotNull()
                   & F.col("sale_currency_name").isNotNull()
                   & (F.col("invoice_currency_name") != F.col("sale_currency_name")))
            .groupBy("id", "sale_currency_name", "invoice_currency_name")
            .agg(F.sum("invoice_amount").cast(D28).alias("invoiced"),
                 F.sum("lines").cast("bigint").alias("lines")))


def refunds_by_project(spark: SparkSession, export_dir: str) -> DataFrame:
    """Refunds credited against milestones, per project and currency."""
    exports = Exports(spark, export_dir)
    credits = milestone_credits(exports.current("project_tasks"), exports.current("move_lines"),
                                ["invoice_currency_name"],
                                line_filter=lambda df: df.where(F.col("invoice_amount") < 0))
    return (credits.groupBy("project_name", "invoice_currency_name")
            .agg((-F.sum("invoice_amount")).cast(D28).alias("refunded"),
                 F.sum("lines").cast("bigint").alias("lines"),
                 F.count_distinct("id").alias("milestones")))


def milestone_date_anomalies(spark: SparkSession, export_dir: str) -> DataFrame:
    """Current milestones with a missing due date, missing start or due before start."""
    tasks = Exports(spark, export_dir).current("project_tasks") \
        .where(F.col("task_type") == "milestone")
    issues = F.filter(F.array(
        F.when(F.col("date_to").isNull(), F.lit("no_due_date")),
        F.when(F.col("date_from").isNull(), F.lit("no_start_date")),
        F.when(F.col("date_to") < F.col("date_from"), F.lit("due_before_start"))),
        lambda x: x.isNotNull())
    return (tasks.select("id", F.col("display_name").alias("name"), "active",
                         issues.alias("issues"))
            .where(F.size("issues") > 0))


_LEDGER = with_ctes(CURRENT_CTES, LEDGER_CTE)
_GROUPS = with_ctes(CURRENT_CTES, LEDGER_CTE, backlog_ctes())

REFERENCED_SALE_LINES_SQL = with_ctes(CURRENT_CTES) + """SELECT DISTINCT sale_line_db_id
FROM milestones WHERE sale_line_db_id IS NOT NULL"""

_CURRENT_RAW_LINES = """raw_lines AS (SELECT * FROM move_lines
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1)"""
_REFS = """refs AS (SELECT DISTINCT sale_line_db_id FROM milestones
  WHERE sale_line_db_id IS NOT NULL),
refs_list AS (SELECT list(sale_line_db_id) AS ids FROM refs)"""

LINES_FOR_SALES_SQL = with_ctes(CURRENT_CTES, _CURRENT_RAW_LINES, _REFS) + """SELECT id,
  sale_line_ids, move_id, date, currency_id, amount_currency,
  sale_line_ids[1] AS first_sale_line_id
FROM raw_lines l WHERE EXISTS (SELECT 1 FROM (SELECT unnest(l.sale_line_ids) AS x) u
                               JOIN refs r ON r.sale_line_db_id = u.x)"""

UNCREDITED_INVOICE_LINES_SQL = with_ctes(CURRENT_CTES, _REFS) + """SELECT id,
  first_sale_line_id,
  list_filter(sale_line_ids, lambda x: list_contains(refs_list.ids, x)) AS matched_sale_line_ids,
  CAST(-amount_currency AS DECIMAL(18,4)) AS amount
FROM lines, refs_list
WHERE (first_sale_line_id IS NULL OR NOT list_contains(refs_list.ids, first_sale_line_id))
  AND len(list_filter(sale_line_ids, lambda x: list_contains(refs_list.ids, x))) > 0"""

SPLIT_INVOICE_LINES_SQL = with_ctes(CURRENT_CTES) + """SELECT id,
  sale_line_ids[1] AS credited_sale_line_id, sale_line_ids[2:] AS other_sale_line_ids,
  CAST(len(sale_line_ids) AS INTEGER) AS n_sale_lines,
  CAST(-amount_currency AS DECIMAL(18,4)) AS amount
FROM lines WHERE len(sale_line_ids) >= 2"""

NON_CUSTOMER_MOVE_LINES_SQL = with_ctes(CURRENT_CTES, _REFS) + """SELECT l.id, l.move_db_id,
  m.move_type, m.state, CAST(-l.amount_currency AS DECIMAL(18,4)) AS amount
FROM lines l LEFT JOIN moves_c m ON m.id = l.move_db_id
WHERE l.first_sale_line_id IN (SELECT sale_line_db_id FROM refs)
  AND (m.id IS NULL OR m.move_type NOT IN ('out_invoice', 'out_refund'))"""

OVER_INVOICED_MILESTONES_SQL = _GROUPS + "SELECT * FROM groups WHERE percentage_to_invoice <= 0"

ZERO_SUBTOTAL_MILESTONES_SQL = _GROUPS + """SELECT name, project_name, date_from, date_to,
  sale_currency_name, invoice_currency_name, invoice_amount,
  CASE WHEN invoice_amount < 0 THEN 'kept_infinite' WHEN invoice_amount = 0
    THEN 'dropped_undefined' ELSE 'dropped_negative_infinite' END AS outcome
FROM groups WHERE sale_price_subtotal = 0"""

MULTI_CURRENCY_MILESTONES_SQL = _GROUPS + """SELECT name, project_name, date_from, date_to,
  sale_currency_name, list_sort(list(DISTINCT invoice_currency_name)) AS currencies,
  CAST(count(DISTINCT invoice_currency_name) AS INTEGER) AS n_currencies
FROM groups GROUP BY ALL HAVING count(DISTINCT invoice_currency_name) >= 2"""

MERGED_LABEL_MILESTONES_SQL = _GROUPS + """SELECT name, project_name, date_from, date_to,
  sale_currency_name, coalesce(invoice_currency_name, '') AS invoice_currency_name,
  list_sort(list(DISTINCT id)) AS milestone_ids,
  list_sort(list(DISTINCT sale_line_db_id)) AS sale_line_ids
FROM kept WHERE name IS NOT NULL AND project_name IS NOT NULL AND sale_currency_name IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT id) >= 2"""

ARCHIVED_MILESTONE_BACKLOG_SQL = with_ctes(
    CURRENT_CTES, LEDGER_CTE,
    "ledger_active AS (SELECT l.*, t.active FROM ledger l JOIN tasks t ON t.id = l.id)",
    backlog_ctes(ledger="ledger_active"),
    """flags AS (SELECT name, project_name, date_from, date_to, sale_currency_name,
  coalesce(invoice_currency_name, '') AS invoice_currency_name,
  bool_and(NOT active) AS all_archived, count(DISTINCT id) AS archived_milestones
  FROM kept WHERE name IS NOT NULL AND project_name IS NOT NULL
    AND sale_currency_name IS NOT NULL GROUP BY ALL)""") + """SELECT b.name, b.project_name,
  b.date_from, b.date_to, b.sale_currency_name, b.invoice_currency_name, b.amount_to_invoice,
  b.days_to_invoice, f.archived_milestones
FROM backlog b JOIN flags f USING (name, project_name, date_from, date_to, sale_currency_name,
  invoice_currency_name)
WHERE f.all_archived"""

UNPRICED_MILESTONES_SQL = with_ctes(CURRENT_CTES) + """SELECT t.id, t.display_name AS name,
  t.project_name, CAST(t.date_to AS DATE) AS date_to, t.sale_line_db_id,
  CASE WHEN t.sale_line_db_id IS NULL THEN 'no_sale_line' ELSE 'missing_sale_line' END AS reason
FROM tasks t LEFT JOIN sales s ON s.id = t.sale_line_db_id
WHERE t.task_type = 'milestone' AND s.id IS NULL"""

INVOICE_COVERAGE_SUMMARY_SQL = with_ctes(CURRENT_CTES, _REFS) + """SELECT currency_name,
  CASE WHEN len(sale_line_ids) = 0 THEN 'no_sale_line'
       WHEN first_sale_line_id IN (SELECT sale_line_db_id FROM refs) THEN 'credited'
       WHEN len(list_filter(sale_line_ids, lambda x: list_contains(refs_list.ids, x))) > 0
         THEN 'lost_split'
       ELSE 'no_milestone' END AS status,
  CAST(sum(-amount_currency) AS DECIMAL(28,4)) AS amount, count(*) AS lines
FROM lines, refs_list GROUP BY ALL"""

SALE_LINE_BALANCE_SQL = with_ctes(CURRENT_CTES) + """SELECT s.id AS sale_line_db_id,
  coalesce(t.cur, '') AS invoice_currency_name, s.currency_name AS sale_currency_name,
  s.price_subtotal AS subtotal, CAST(coalesce(t.inv, 0) AS DECIMAL(28,4)) AS invoiced,
  CAST(s.price_subtotal - CAST(coalesce(t.inv, 0) AS DECIMAL(28,4)) AS DECIMAL(29,4)) AS "left",
  coalesce(t.n, 0) AS lines
FROM sales s LEFT JOIN (
  SELECT first_sale_line_id, coalesce(currency_name, '') AS cur, sum(-amount_currency) AS inv,
    count(*) AS n FROM lines WHERE first_sale_line_id IS NOT NULL GROUP BY ALL) t
  ON t.first_sale_line_id = s.id"""

LATE_ARRIVING_LINES_SQL = with_ctes("""firsts AS (SELECT id, sale_line_ids,
  CAST(date AS DATE) AS date, write_date FROM move_lines WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date) = 1)""") + """SELECT id, date,
  write_date AS first_written,
  CAST(date_diff('day', date, CAST(write_date AS DATE)) AS INTEGER) AS lag,
  sale_line_ids[1] AS first_sale_line_id
FROM firsts WHERE write_date > CAST(date AS TIMESTAMP) + INTERVAL 30 DAY"""

TASK_DUE_DATE_CHANGES_SQL = """SELECT id, write_date,
  CAST(CASE WHEN prev <> 'false' THEN TRY_CAST(prev AS TIMESTAMP) END AS DATE) AS old_due,
  CAST(CASE WHEN date_to <> 'false' THEN TRY_CAST(date_to AS TIMESTAMP) END AS DATE) AS new_due,
  CAST(date_diff('day',
    CAST(CASE WHEN prev <> 'false' THEN TRY_CAST(prev AS TIMESTAMP) END AS DATE),
    CAST(CASE WHEN date_to <> 'false' THEN TRY_CAST(date_to AS TIMESTAMP) END AS DATE))
    AS INTEGER) AS slip_days
FROM (SELECT id, write_date, date_to,
        lag(date_to) OVER (PARTITION BY id ORDER BY write_date) AS prev
      FROM (SELECT DISTINCT id, write_date, date_to FROM project_tasks
            WHERE task_type = 'milestone' AND id IS NOT NULL AND write_date IS NOT NULL))
WHERE prev IS NOT NULL AND prev <> date_to"""

PARTNER_INVOICING_SQL = with_ctes(CURRENT_CTES, _REFS) + """SELECT m.partner_db_id,
  m.partner_name, l.currency_name, CAST(sum(-l.amount_currency) AS DECIMAL(28,4)) AS invoiced,
  count(*) AS lines
FROM lines l LEFT JOIN moves_c m ON m.id = l.move_db_id
WHERE l.first_sale_line_id IN (SELECT sale_line_db_id FROM refs)
GROUP BY ALL"""

INVOICE_CURRENCY_MISMATCH_SQL = _LEDGER + """SELECT id, sale_currency_name,
  invoice_currency_name, CAST(sum(invoice_amount) AS DECIMAL(28,4)) AS invoiced,
  count(*) AS lines
FROM ledger WHERE sale_currency_name IS NOT NULL AND invoice_currency_name IS NOT NULL
  AND sale_currency_name <> invoice_currency_name GROUP BY ALL"""

REFUNDS_BY_PROJECT_SQL = _LEDGER + """SELECT project_name, invoice_currency_name,
  CAST(-sum(invoice_amount) AS DECIMAL(28,4)) AS refunded, count(*) AS lines,
  count(DISTINCT id) AS milestones
FROM ledger WHERE invoice_amount < 0 GROUP BY ALL"""

MILESTONE_DATE_ANOMALIES_SQL = with_ctes(CURRENT_CTES) + """SELECT id, display_name AS name,
  active, list_filter([CASE WHEN date_to IS NULL THEN 'no_due_date' END,
    CASE WHEN date_from IS NULL THEN 'no_start_date' END,
    CASE WHEN date_to < date_from THEN 'due_before_start' END], lambda x: x IS NOT NULL) AS issues
FROM tasks WHERE task_type = 'milestone'
  AND (date_to IS NULL OR date_from IS NULL OR date_to < date_from)"""
