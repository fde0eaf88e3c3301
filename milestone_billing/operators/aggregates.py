"""Aggregations of the backlog and the routing sheet.

All of them are hash aggregations with a map-side partial step, so a hot
key (one project with a large share of the milestones, one retainer sale
line with a large share of the invoice lines) is pre-combined on every
mapper and crosses the shuffle as one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milestone_billing.schemas import BACKLOG_KEYS

INVOICED_TYPE = T.DecimalType(28, 4)


def referenced_sale_lines(milestones: DataFrame) -> DataFrame:
    """Distinct non-NULL sale line ids that milestones point to."""
    return (milestones.select("sale_line_db_id").where(F.col("sale_line_db_id").isNotNull())
            .distinct())


def credited_totals(lines: DataFrame) -> DataFrame:
    """Invoiced amount and line count per credited sale line and invoice currency."""
    return (lines.where(F.col("first_sale_line_id").isNotNull())
            .groupBy("first_sale_line_id", "invoice_currency_name")
            .agg(F.sum("invoice_amount").alias("invoice_amount"),
                 F.count(F.lit(1)).alias("lines")))


def billing_rollup(ledger: DataFrame, *more_keys: str) -> DataFrame:
    """One row per backlog key (and ``more_keys``): greatest subtotal and summed invoiced amount.

    The subtotal repeats on every ledger row of a milestone, so ``max`` undoes
    the fan-out of the invoice-line join, while invoiced amounts add up --
    also across distinct milestones that share all six labels.
    """
    return (ledger.where(_no_null_keys())
            .groupBy(*BACKLOG_KEYS, *more_keys)
            .agg(F.max("sale_price_subtotal").alias("sale_price_subtotal"),
                 F.sum("invoice_amount").cast(INVOICED_TYPE).alias("invoice_amount")))


def _no_null_keys():
    cond = F.lit(True)
    for k in BACKLOG_KEYS:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_routes(routes: DataFrame) -> DataFrame:
    """Per exact project value: webhook of the last sheet row, routed flag, row count.

    The last row wins even when its webhook is blank; a blank webhook
    (NULL or empty) means the project is not routed.
    """
    latest = F.max_by(F.col("webhook"), F.col("route_seq"))
    return (routes.where(F.col("project").isNotNull())
            .groupBy("project")
            .agg(latest.alias("webhook"), F.count(F.lit(1)).alias("rows"))
            .select("project", "webhook",
                    (F.col("webhook").isNotNull() & (F.col("webhook") != "")).alias("routed"),
                    "rows"))


def project_bullets(report: DataFrame) -> DataFrame:
    """Per raw project name: overdue and upcoming bullet lists in backlog order.

    Each list holds ``- message`` lines joined by newlines (empty when there
    are none), ordered like the report: by days, then the remaining keys.
    """
    item = F.struct("days_to_invoice", "name", "date_from", "sale_currency_name",
                    "invoice_currency_name", "message")

    def bullets(cond):
        collected = F.array_sort(F.collect_list(F.when(cond, item)))
        return F.array_join(F.transform(collected, lambda x: F.concat(F.lit("- "), x["message"])),
                            "\n")

    return (report.groupBy("project_name")
            .agg(bullets(F.col("days_to_invoice") < 0).alias("overdue_lines"),
                 bullets(F.col("days_to_invoice") >= 0).alias("upcoming_lines"),
                 F.min("days_to_invoice").alias("min_days"),
                 F.count(F.lit(1)).alias("backlog_rows")))
