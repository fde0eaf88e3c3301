"""Approximate and sampled reports for large runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milestone_billing.functions.decode import first_sale_line
from milestone_billing.functions.measures import month_start
from milestone_billing.jobs import DEFAULT_AS_OF, DEFAULT_CUTOFF
from milestone_billing.jobs.reference_sql import (CURRENT_CTES, LEDGER_CTE, backlog_ctes,
                                                  with_ctes)
from milestone_billing.operators.sketches import hash_fraction, with_total
from milestone_billing.plans.backlog import backlog_from_exports
from milestone_billing.plans.inputs import Exports
from milestone_billing.schemas import BACKLOG_KEYS, MONEY

# percentile_approx accuracy: rank error at most rows / ACCURACY.
ACCURACY = 10_000


def approx_days_to_invoice_quantiles(spark: SparkSession, export_dir: str,
                                     cutoff: str = DEFAULT_CUTOFF,
                                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Median and 90th percentile of days until due per project, from mergeable sketches."""
    q = F.percentile_approx("days_to_invoice", [0.5, 0.9], ACCURACY)
    return (backlog_from_exports(Exports(spark, export_dir), cutoff, as_of)
            .groupBy("project_name")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("__q"))
            .select("project_name", "rows", F.col("__q")[0].cast("int").alias("p50"),
                    F.col("__q")[1].cast("int").alias("p90")))


def approx_invoice_amount_quantiles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of invoiced line amounts per currency."""
    lines = Exports(spark, export_dir).current("move_lines")
    amount = (-F.col("amount_currency")).cast(MONEY)
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], ACCURACY)
    return (lines.groupBy("currency_name")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
            .select("currency_name", "lines",
                    *[F.col("__q")[i].cast(MONEY).alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_distinct_invoiced_sale_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Distinct credited sale lines per month and currency.

    Counted in two aggregation steps -- distinct (month, currency, sale line)
    triples, then triples per group -- each combined map-side, so the shuffle
    carries at most one row per triple and partition; the count is exact.
    """
    lines = (Exports(spark, export_dir).current("move_lines")
             .where(F.size("sale_line_ids") > 0)
             .select(month_start("date").alias("month"), "currency_name",
                     first_sale_line("sale_line_ids").alias("sale_line_db_id")))
    per_line = lines.groupBy("month", "currency_name", "sale_line_db_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("month", "currency_name").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.count("sale_line_db_id").alias("sale_lines"))


def heavy_hitter_sale_lines(spark: SparkSession, export_dir: str, phi: float = 0.01) -> DataFrame:
    """Sale lines credited by at least a share ``phi`` of all invoice lines.

    Counts per sale line are combined map-side, so even a sale line holding a
    third of all lines costs one row per partition in the shuffle.
    """
    lines = (Exports(spark, export_dir).current("move_lines")
             .where(F.size("sale_line_ids") > 0)
             .select(first_sale_line("sale_line_ids").alias("sale_line_db_id")))
    counts = lines.groupBy("sale_line_db_id").agg(F.count(F.lit(1)).alias("lines"))
    total = lines.agg(F.count(F.lit(1)).alias("n"))
    return (with_total(counts, total, "__n")
            .where(F.col("lines") >= F.lit(float(phi)) * F.col("__n"))
            .select("sale_line_db_id", "lines"))


def sampled_backlog_audit(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                          as_of: str = DEFAULT_AS_OF, fraction: float = 0.01,
                          seed: int = 42) -> DataFrame:
    """Backlog rows drawn with probability ``fraction`` by a hash of seed and key."""
    backlog = backlog_from_exports(Exports(spark, export_dir), cutoff, as_of)
    return (backlog.where(hash_fraction(seed, *BACKLOG_KEYS) < F.lit(float(fraction)))
            .select(*BACKLOG_KEYS, "amount_to_invoice", "percentage_to_invoice",
                    "days_to_invoice"))


APPROX_DISTINCT_INVOICED_SALE_LINES_SQL = with_ctes(CURRENT_CTES) + """SELECT
  CAST(date_trunc('month', date) AS DATE) AS month, currency_name, count(*) AS lines,
  count(DISTINCT first_sale_line_id) AS sale_lines
FROM lines WHERE len(sale_line_ids) > 0 GROUP BY ALL"""

HEAVY_HITTER_SALE_LINES_SQL = with_ctes(CURRENT_CTES) + """SELECT first_sale_line_id
  AS sale_line_db_id, count(*) AS lines
FROM lines WHERE len(sale_line_ids) > 0 GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM lines WHERE len(sale_line_ids) > 0)"""

# Exact quantiles by rank; the approximate ones must fall within the stated rank band.
EXACT_DAYS_TO_INVOICE_QUANTILES_SQL = with_ctes(CURRENT_CTES, LEDGER_CTE, backlog_ctes()) + """
SELECT project_name, count(*) AS rows,
  CAST(quantile_disc(days_to_invoice, 0.5) AS INTEGER) AS p50,
  CAST(quantile_disc(days_to_invoice, 0.9) AS INTEGER) AS p90
FROM backlog GROUP BY project_name"""
