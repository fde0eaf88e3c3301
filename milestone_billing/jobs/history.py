"""The backlog across time: as known at a past moment, changes between runs, daily history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milestone_billing.functions.measures import as_date, days_to_invoice
from milestone_billing.jobs import DEFAULT_AS_OF, DEFAULT_CUTOFF
from milestone_billing.jobs.reference_sql import (CURRENT_CTES, LEDGER_CTE, backlog_ctes,
                                                  with_ctes)
from milestone_billing.plans.backlog import BACKLOG_COLUMNS, backlog_from_exports
from milestone_billing.plans.inputs import Exports
from milestone_billing.schemas import BACKLOG_KEYS
from milestone_billing.session import work_dir
from milestone_billing.sinks.partitions import partition_path, path_exists, write_partition

DEFAULT_KNOWN_AT = "2025-01-01 00:00:00"


def backlog_as_known_at(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                        as_of: str = DEFAULT_AS_OF, known_at: str = DEFAULT_KNOWN_AT
                        ) -> DataFrame:
    """The backlog computed only from versions written at or before ``known_at``."""
    return backlog_from_exports(Exports(spark, export_dir, known_at=known_at), cutoff, as_of)


def backlog_changes(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                    as_of_1: str = "2025-01-01", known_1: str = DEFAULT_KNOWN_AT,
                    as_of_2: str = DEFAULT_AS_OF, known_2: str = "2025-07-01 00:00:00"
                    ) -> DataFrame:
    """Backlog groups added, cleared or with a different amount left between two runs."""
    old = backlog_as_known_at(spark, export_dir, cutoff, as_of_1, known_1) \
        .select(*BACKLOG_KEYS, F.col("amount_to_invoice").alias("old_left"))
    new = backlog_as_known_at(spark, export_dir, cutoff, as_of_2, known_2) \
        .select(*BACKLOG_KEYS, F.col("amount_to_invoice").alias("new_left"))
    both = old.join(new, BACKLOG_KEYS, "full_outer")
    change = (F.when(F.col("old_left").isNull(), "added")
              .when(F.col("new_left").isNull(), "cleared")
              .when(F.col("old_left") != F.col("new_left"), "changed"))
    return (both.select(*BACKLOG_KEYS, change.alias("change"), "old_left", "new_left")
            .where(F.col("change").isNotNull()))


def backlog_history(exports: Exports, cutoff: str, start: str | dt.date,
                    end: str | dt.date) -> DataFrame:
    """Backlog rows for every analysis day from ``start`` to ``end`` inclusive.

    The groups do not depend on the analysis day, only ``days_to_invoice``
    does, so they are computed once and each row is repeated per day with a
    generator, not a join.
    """
    groups = backlog_from_exports(exports, cutoff, start)
    days = F.sequence(as_date(start), as_date(end))
    return (groups.withColumn("as_of", F.explode(days))
            .withColumn("days_to_invoice", days_to_invoice("date_to", F.col("as_of")))
            .select(*BACKLOG_COLUMNS, "as_of"))


def backfill_backlog_history(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                             start: str = "2025-06-01", end: str = "2025-06-30",
                             root: str | None = None) -> DataFrame:
    """Write the daily backlog history partitioned by ``as_of`` and return those days.

    Only the partitions of the given days are replaced, so backfills of other
    ranges stay.
    """
    path = f"{root or work_dir(spark) + '/billing'}/backlog_history"
    history = backlog_history(Exports(spark, export_dir), cutoff, start, end)
    # Rebalancing keeps the files of a day few but splits days too large for one task.
    (history.hint("rebalance", "as_of").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(path))
    # Days without rows are not part of the write above, and an earlier backfill may have had some.
    first, last = (dt.date.fromisoformat(str(day)) for day in (start, end))
    days = {first + dt.timedelta(i) for i in range((last - first).days + 1)}
    filled = {r["as_of"] for r in history.select("as_of").distinct().collect()}
    for day in sorted(days - filled):
        if path_exists(spark, partition_path(path, day)):
            write_partition(history.limit(0), path, day)
    if not path_exists(spark, path):
        return history.limit(0)
    schema = T.StructType([*history.drop("as_of").schema, T.StructField("as_of", T.DateType())])
    written = spark.read.schema(schema).option("basePath", path).parquet(path)
    return (written.where((F.col("as_of") >= as_date(start)) & (F.col("as_of") <= as_date(end)))
            .select(*BACKLOG_COLUMNS, F.col("as_of").cast("date").alias("as_of")))


def _known(table: str, known_at: str) -> str:
    return f"(SELECT * FROM {table} WHERE write_date <= TIMESTAMP '{known_at}')"


def _as_known_sql(known_at: str, as_of: str) -> str:
    ctes = CURRENT_CTES
    for t in ("project_tasks", "order_lines", "moves", "move_lines"):
        ctes = ctes.replace(f"FROM {t}\n", f"FROM {_known(t, known_at)}\n") \
            .replace(f"FROM {t} ", f"FROM {_known(t, known_at)} ")
    return ctes + ",\n" + LEDGER_CTE + ",\n" + backlog_ctes(as_of=as_of)


BACKLOG_AS_KNOWN_AT_SQL = "WITH " + _as_known_sql(DEFAULT_KNOWN_AT, DEFAULT_AS_OF) + \
    "\nSELECT * FROM backlog"

BACKFILL_BACKLOG_HISTORY_SQL = with_ctes(CURRENT_CTES, LEDGER_CTE,
                                         backlog_ctes(as_of="2025-06-01")) + """SELECT name,
  project_name, date_from, date_to, sale_currency_name, invoice_currency_name,
  sale_price_subtotal, invoice_amount, amount_to_invoice, percentage_to_invoice,
  CAST(date_diff('day', CAST(d AS DATE), date_to) AS INTEGER) AS days_to_invoice,
  CAST(d AS DATE) AS as_of
FROM backlog, unnest(generate_series(DATE '2025-06-01', DATE '2025-06-30', INTERVAL 1 DAY)) t(d)"""


def _as_known_query(known_at: str, as_of: str) -> str:
    return "(WITH " + _as_known_sql(known_at, as_of) + "\nSELECT * FROM backlog)"


BACKLOG_CHANGES_SQL = f"""SELECT name, project_name, date_from, date_to, sale_currency_name,
  invoice_currency_name,
  CASE WHEN o.amount_to_invoice IS NULL THEN 'added'
       WHEN n.amount_to_invoice IS NULL THEN 'cleared' ELSE 'changed' END AS change,
  o.amount_to_invoice AS old_left, n.amount_to_invoice AS new_left
FROM {_as_known_query(DEFAULT_KNOWN_AT, "2025-01-01")} o
FULL OUTER JOIN {_as_known_query("2025-07-01 00:00:00", DEFAULT_AS_OF)} n
  USING (name, project_name, date_from, date_to, sale_currency_name, invoice_currency_name)
WHERE o.amount_to_invoice IS NULL OR n.amount_to_invoice IS NULL
   OR o.amount_to_invoice <> n.amount_to_invoice"""
