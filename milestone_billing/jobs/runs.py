"""Written outputs of the daily run: report, outbox, the run itself and its resumption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milestone_billing.jobs import DEFAULT_AS_OF, DEFAULT_CUTOFF, DEFAULT_ROLES
from milestone_billing.jobs.reference_sql import (CURRENT_CTES, LEDGER_CTE, MESSAGE_EXPR,
                                                  backlog_ctes, with_ctes)
from milestone_billing.operators.positions import with_position
from milestone_billing.plans.backlog import URGENCY_ORDER
from milestone_billing.plans.inputs import Exports
from milestone_billing.plans.runs import (OUTPUTS, daily_run, outbox_rows, read_outbox,
                                          report_rows, write_outbox, write_report)
from milestone_billing.sinks.partitions import (read_csv_partition, read_partition,
                                                write_csv_partition)
from milestone_billing.session import work_dir
from milestone_billing.sources.exports import export_path


def billing_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder of the written billing tables: ``root``, else below the shared work folder."""
    return (root or f"{work_dir(spark)}/billing").rstrip("/")


def billing_report_export(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                          as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Write the backlog report of ``as_of`` and return the written rows."""
    root = billing_root(spark, root)
    write_report(Exports(spark, export_dir), root, cutoff, as_of)
    return read_partition(spark, f"{root}/report", as_of)


def spreadsheet_report_export(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                              as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Write the backlog report of ``as_of`` as text for spreadsheets, most urgent rows first.

    Returns what a reader of the files gets.  A large report has several files,
    each with a header, whose names sort in the order of the report.
    """
    root = billing_root(spark, root)
    report = with_position(report_rows(Exports(spark, export_dir), cutoff, as_of), URGENCY_ORDER)
    write_csv_partition(report, f"{root}/report_text", as_of)
    return read_csv_partition(spark, f"{root}/report_text", as_of, report.schema)


def reminder_outbox_write(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                          as_of: str = DEFAULT_AS_OF, roles: dict | None = None,
                          root: str | None = None) -> DataFrame:
    """Write the reminder outbox of ``as_of`` and return the written rows."""
    root = billing_root(spark, root)
    write_outbox(Exports(spark, export_dir), root, cutoff, as_of,
                 DEFAULT_ROLES if roles is None else roles)
    return read_outbox(spark, root, as_of)


def _counts_frame(spark: SparkSession, counts: dict) -> DataFrame:
    return spark.createDataFrame([(name, int(counts[name])) for name in OUTPUTS],
                                 "output string, rows bigint")


def daily_billing_run(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                      as_of: str = DEFAULT_AS_OF, roles: dict | None = None,
                      root: str | None = None) -> DataFrame:
    """Run the whole day: ledger, report and outbox; return rows written per output."""
    counts = daily_run(Exports(spark, export_dir), billing_root(spark, root), cutoff, as_of,
                       DEFAULT_ROLES if roles is None else roles)
    return _counts_frame(spark, counts)


def resume_billing_run(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                       as_of: str = DEFAULT_AS_OF, roles: dict | None = None,
                       root: str | None = None) -> DataFrame:
    """Complete a stopped run of ``as_of`` without duplicating outputs; return its outbox."""
    root = billing_root(spark, root)
    daily_run(Exports(spark, export_dir), root, cutoff, as_of,
              DEFAULT_ROLES if roles is None else roles, resume=True)
    return read_outbox(spark, root, as_of).where(F.col("as_of").isNotNull())


def reminder_send_queue(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                        as_of: str = DEFAULT_AS_OF, roles: dict | None = None) -> DataFrame:
    """The reminders of ``as_of`` that were not delivered yet, most urgent project first.

    A sender that takes its messages from here can be run again at any time: a
    reminder leaves the queue once an attempt was answered with a status from
    200 to 299.  The outbox is worked out anew and not written.
    """
    exports = Exports(spark, export_dir)
    outbox = outbox_rows(exports, report_rows(exports, cutoff, as_of), as_of,
                         DEFAULT_ROLES if roles is None else roles)
    delivered = spark.read.parquet(export_path(export_dir, "reminder_deliveries")).where(
        (F.col("as_of") == F.lit(str(as_of)).cast("date")) & F.col("status").between(200, 299))
    return with_position(outbox.join(delivered, "project_name", "left_anti"),
                         ["min_days", "project_name"])


def reminder_delivery_log(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                          as_of: str = DEFAULT_AS_OF, min_failures: int = 2) -> DataFrame:
    """Reminders of ``as_of`` that never arrived or failed repeatedly, without their webhooks.

    ``reminder_deliveries`` has one row per attempt, by analysis date and
    project name; a status from 200 to 299 means delivered.  The reminders are
    worked out anew from the exports; the written outbox is neither read nor
    changed.
    """
    exports = Exports(spark, export_dir)
    sent = outbox_rows(exports, report_rows(exports, cutoff, as_of), as_of, None).select(
        "message_id", F.lit(str(as_of)).cast("date").alias("as_of"), "project_name")
    delivered = F.col("status").between(200, 299)
    attempts = (spark.read.parquet(export_path(export_dir, "reminder_deliveries"))
                .where(F.col("as_of") == F.lit(str(as_of)).cast("date"))
                .dropDuplicates(["attempt_id"]).groupBy("project_name").agg(
                    F.count("*").alias("attempts"),
                    F.count(F.when(~F.coalesce(delivered, F.lit(False)), 1)).alias("failures"),
                    F.max_by("status", F.struct("attempted_at", "attempt_id")).alias("last_status"),
                    F.min(F.when(delivered, F.col("attempted_at").cast("timestamp"))).alias("delivered_at")))
    state = (F.when(F.col("delivered_at").isNotNull(), "delivered")
             .when(F.col("attempts") > 0, "failed").otherwise("unsent"))
    return (sent.join(attempts, "project_name", "left").fillna(0, ["attempts", "failures"])
            .where(F.col("delivered_at").isNull() | (F.col("failures") >= min_failures))
            .select("message_id", "as_of", "project_name", state.alias("state"), "attempts",
                    "failures", "last_status", "delivered_at"))


SPREADSHEET_REPORT_EXPORT_SQL = with_ctes(CURRENT_CTES, LEDGER_CTE, backlog_ctes()) + f"""
SELECT row_number() OVER (ORDER BY {', '.join(URGENCY_ORDER)}) AS position, *,
  {MESSAGE_EXPR} AS message FROM backlog"""
