"""Ingest, current tables and export audits of the raw ERP exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milestone_billing.functions.decode import strip_unicode
from milestone_billing.jobs.reference_sql import (DECODED_MOVE_LINES, DECODED_MOVES,
                                                  DECODED_ORDER_LINES, DECODED_TASKS, LATEST,
                                                  LATEST_ROUTES_CTE, STRIP_CHARS, with_ctes)
from milestone_billing.jobs.streams import merged_versions
from milestone_billing.operators.aggregates import latest_routes as latest_routes_op
from milestone_billing.operators.ingest import quarantined_rows, valid_rows
from milestone_billing.operators.quality import duplicate_versions, export_quality
from milestone_billing.plans.inputs import Exports
from milestone_billing.schemas import VERSIONED_TABLES
from milestone_billing.session import work_dir


def write_ingested(spark: SparkSession, export_dir: str, table: str,
                   root: str | None = None) -> DataFrame:
    """Write the typed rows of one export and its quarantine; return the typed rows.

    They go to ``root``, or below the shared work folder, as ``<table>`` and
    ``<table>_quarantine``.  Both are overwritten as a whole, so rerunning an
    ingest of the same export gives the same tables.
    """
    exports = Exports(spark, export_dir)
    raw = exports.routes() if table == "webhook_routes" else exports.raw(table)
    path = f"{root or work_dir(spark) + '/ingested'}/{table}"
    valid_rows(raw, table).write.mode("overwrite").parquet(path)
    quarantined_rows(raw, table).write.mode("overwrite").parquet(f"{path}_quarantine")
    return spark.read.parquet(path)


def ingest_project_tasks(spark: SparkSession, export_dir: str, root: str | None = None) -> DataFrame:
    """Typed task rows, one per valid raw row, repeats kept; invalid ones go to a quarantine."""
    return write_ingested(spark, export_dir, "project_tasks", root)


def ingest_order_lines(spark: SparkSession, export_dir: str, root: str | None = None) -> DataFrame:
    """Typed sale line rows, one per valid raw row, repeats kept; invalid ones go to a quarantine."""
    return write_ingested(spark, export_dir, "order_lines", root)


def ingest_moves(spark: SparkSession, export_dir: str, root: str | None = None) -> DataFrame:
    """Typed move header rows, one per valid raw row, repeats kept; invalid ones go to a quarantine."""
    return write_ingested(spark, export_dir, "moves", root)


def ingest_move_lines(spark: SparkSession, export_dir: str, root: str | None = None) -> DataFrame:
    """Typed accounting line rows, one per valid raw row, repeats kept; invalid ones go to a quarantine."""
    return write_ingested(spark, export_dir, "move_lines", root)


def ingest_webhook_routes(spark: SparkSession, export_dir: str,
                          root: str | None = None) -> DataFrame:
    """Routing sheet rows bound by header name; rows without a project are quarantined."""
    return write_ingested(spark, export_dir, "webhook_routes", root)


def current_project_tasks(spark: SparkSession, export_dir: str, root: str | None = None) -> DataFrame:
    """The latest version of each task, merged into a table that only grows by new files."""
    return merged_versions(spark, export_dir, "project_tasks", root).versions("latest_valid")


def current_order_lines(spark: SparkSession, export_dir: str, root: str | None = None) -> DataFrame:
    """The latest version of each sale line, merged likewise."""
    return merged_versions(spark, export_dir, "order_lines", root).versions("latest_valid")


def current_moves(spark: SparkSession, export_dir: str, root: str | None = None) -> DataFrame:
    """The latest version of each move header, merged likewise."""
    return merged_versions(spark, export_dir, "moves", root).versions("latest_valid")


def current_move_lines(spark: SparkSession, export_dir: str, root: str | None = None) -> DataFrame:
    """The latest version of each accounting line, merged likewise."""
    return merged_versions(spark, export_dir, "move_lines", root).versions("latest_valid")


def export_quality_summary(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per raw export: rows, ids, exact repeats, superseded versions, invalid rows."""
    exports = Exports(spark, export_dir)
    out = None
    for table in VERSIONED_TABLES:
        part = export_quality(exports.raw(table), table)
        out = part if out is None else out.unionByName(part)
    routes = exports.routes()
    return out.unionByName(export_quality(routes, "webhook_routes",
                                          quarantined_rows(routes, "webhook_routes")))


def latest_routes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per exact project value of the routing sheet: the last row's webhook."""
    return latest_routes_op(Exports(spark, export_dir).routes())


def duplicate_export_rows(spark: SparkSession, export_dir: str) -> DataFrame:
    """Versions exported more than once, per table."""
    exports = Exports(spark, export_dir)
    out = None
    for table in VERSIONED_TABLES:
        part = duplicate_versions(exports.raw(table), table)
        out = part if out is None else out.unionByName(part)
    return out


def route_conflicts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Routing keys that repeat or collide once stripped and lower-cased."""
    routes = Exports(spark, export_dir).routes().where(F.col("project").isNotNull())
    blank = F.col("webhook").isNull() | (F.col("webhook") == "")
    return (routes.withColumn("normal_project", F.lower(strip_unicode("project")))
            .groupBy("normal_project")
            .agg(F.array_sort(F.collect_set("project")).alias("variants"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.when(~blank, F.col("webhook"))).alias("webhooks"),
                 F.max_by(blank, F.col("route_seq")).alias("last_blank"))
            .where(F.col("rows") >= 2))


_VALID_REL = r"""regexp_full_match({c}, '\[\s*-?[0-9]+\s*,\s*".*"\s*\]', 's')"""


def _valid(c: str, kind: str) -> str:
    if kind == "rel":
        test = _VALID_REL.format(c=c)
    elif kind == "ts":
        test = (f"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
                f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND TRY_CAST({c} AS TIMESTAMP) IS NOT NULL")
    else:
        test = (f"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"AND TRY_CAST({c} AS DATE) IS NOT NULL")
    return f"({c} = 'false' OR ({test}))"


_VALID = {
    "project_tasks": ["id IS NOT NULL", "write_date IS NOT NULL", "task_type IS NOT NULL",
                      _valid("project_id", "rel"), _valid("sale_line_id", "rel"),
                      _valid("date_from", "ts"), _valid("date_to", "ts")],
    "order_lines": ["id IS NOT NULL", "write_date IS NOT NULL", _valid("order_id", "rel"),
                    _valid("currency_id", "rel"), _valid("create_date", "ts")],
    "moves": ["id IS NOT NULL", "write_date IS NOT NULL", "move_type IS NOT NULL",
              _valid("partner_id", "rel"), _valid("invoice_date", "date")],
    "move_lines": ["id IS NOT NULL", "write_date IS NOT NULL", _valid("move_id", "rel"),
                   _valid("currency_id", "rel"), _valid("date", "date")],
}
_DECODED = {"project_tasks": DECODED_TASKS, "order_lines": DECODED_ORDER_LINES,
            "moves": DECODED_MOVES, "move_lines": DECODED_MOVE_LINES}


def _ingest_sql(table: str) -> str:
    return f"{_DECODED[table]} WHERE {' AND '.join(_VALID[table])}"


INGEST_PROJECT_TASKS_SQL = _ingest_sql("project_tasks")
INGEST_ORDER_LINES_SQL = _ingest_sql("order_lines")
INGEST_MOVES_SQL = _ingest_sql("moves")
INGEST_MOVE_LINES_SQL = _ingest_sql("move_lines")
INGEST_WEBHOOK_ROUTES_SQL = """SELECT route_seq, project, CASE WHEN webhook <> '' THEN webhook END
  AS webhook FROM webhook_routes WHERE route_seq IS NOT NULL AND project IS NOT NULL"""

CURRENT_PROJECT_TASKS_SQL = f"{INGEST_PROJECT_TASKS_SQL} {LATEST}"
CURRENT_ORDER_LINES_SQL = f"{INGEST_ORDER_LINES_SQL} {LATEST}"
CURRENT_MOVES_SQL = f"{INGEST_MOVES_SQL} {LATEST}"
CURRENT_MOVE_LINES_SQL = f"{INGEST_MOVE_LINES_SQL} {LATEST}"

LATEST_ROUTES_SQL = with_ctes(LATEST_ROUTES_CTE) + """SELECT project, webhook,
  coalesce(webhook <> '', false) AS routed, rows FROM routes_latest"""

DUPLICATE_EXPORT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, write_date, count(*) AS copies FROM {t} "
    f"WHERE id IS NOT NULL GROUP BY id, write_date HAVING count(*) >= 2"
    for t in ("project_tasks", "order_lines", "moves", "move_lines"))

ROUTE_CONFLICTS_SQL = f"""SELECT lower(trim(project, {STRIP_CHARS})) AS normal_project,
  list_sort(list_distinct(list(project))) AS variants, count(*) AS rows,
  count(DISTINCT CASE WHEN webhook <> '' THEN webhook END) AS webhooks,
  arg_max(webhook IS NULL OR webhook = '', route_seq) AS last_blank
FROM webhook_routes WHERE project IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2"""

_REL_COLS = {"project_tasks": ["project_id", "sale_line_id"],
             "order_lines": ["order_id", "currency_id"], "moves": ["partner_id"],
             "move_lines": ["move_id", "currency_id"]}


def _quality_sql(table: str) -> str:
    missing = " OR ".join(f"{c} = 'false'" for c in _REL_COLS[table])
    return f"""SELECT '{table}' AS table_name, count(*) AS rows, count(DISTINCT id) AS ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
  (SELECT count(*) FROM (SELECT DISTINCT id, write_date FROM {table} WHERE id IS NOT NULL))
    - count(DISTINCT id) AS superseded,
  count(*) FILTER (WHERE NOT ({' AND '.join(_VALID[table])})
    OR ({' AND '.join(_VALID[table])}) IS NULL) AS invalid_rows,
  count(*) FILTER (WHERE {missing}) AS missing_relations
FROM {table}"""


EXPORT_QUALITY_SUMMARY_SQL = " UNION ALL ".join(
    [_quality_sql(t) for t in ("project_tasks", "order_lines", "moves", "move_lines")] +
    ["""SELECT 'webhook_routes', count(*), count(DISTINCT route_seq),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM webhook_routes)), 0,
  count(*) FILTER (WHERE project IS NULL OR route_seq IS NULL), 0 FROM webhook_routes"""])
