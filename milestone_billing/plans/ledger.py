"""The milestone ledger: each milestone with its sale line and credited invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milestone_billing.functions.measures import month_label
from milestone_billing.operators.aggregates import credited_totals
from milestone_billing.operators.joins import (attach_invoice_lines, attach_invoice_rate,
                                               attach_sale_lines)
from milestone_billing.operators.scans import (scan_customer_invoices, scan_invoice_lines,
                                               scan_milestones, scan_sale_lines)
from milestone_billing.plans.inputs import Exports

LEDGER_COLUMNS = ["sale_line_db_id", "id", "name", "date_from", "date_to", "project_db_id",
                  "project_name", "sale_line_name", "create_date", "sale_price_subtotal",
                  "sale_currency_name", "sale_month", "invoice_date", "invoice_currency_name",
                  "currency_rate", "invoice_amount", "invoice_month"]


def milestone_ledger(tasks: DataFrame, sale_lines: DataFrame, moves: DataFrame | None,
                     move_lines: DataFrame) -> DataFrame:
    """Milestone x credited invoice line, from current decoded tables.

    An invoice line is credited in full to the first sale line it names, and
    to every milestone pointing to that sale line.  A milestone with no
    credited line gives one row with NULL invoice columns.  ``moves`` only
    supplies the exchange rate, which customer invoices and refunds have and
    other moves lack; pass None to skip that join (NULL rate).
    """
    milestones = scan_milestones(tasks)
    priced = attach_sale_lines(milestones, scan_sale_lines(sale_lines))
    lines = scan_invoice_lines(move_lines)
    if moves is None:
        lines = lines.withColumn("currency_rate", F.lit(None).cast("double"))
    else:
        lines = attach_invoice_rate(lines, scan_customer_invoices(moves))
    ledger = attach_invoice_lines(priced, lines.drop("line_id", "move_db_id"))
    return ledger.select(
        "sale_line_db_id", "id", "name", "date_from", "date_to", "project_db_id",
        "project_name", "sale_line_name", "create_date", "sale_price_subtotal",
        "sale_currency_name", month_label("create_date").alias("sale_month"),
        "invoice_date", "invoice_currency_name", "currency_rate", "invoice_amount",
        month_label("invoice_date").alias("invoice_month"))


def ledger_from_exports(exports: Exports, with_rate: bool = True) -> DataFrame:
    return milestone_ledger(exports.current("project_tasks"), exports.current("order_lines"),
                            exports.current("moves") if with_rate else None,
                            exports.current("move_lines"))


def credited_ledger(tasks: DataFrame, sale_lines: DataFrame, move_lines: DataFrame,
                    milestone_filter=None, priced_only: bool = False) -> DataFrame:
    """The ledger pre-aggregated to milestone x invoice currency.

    Same columns as the backlog needs from the ledger, with ``invoice_amount``
    already summed per credited sale line and currency before the join, so
    a sale line with a huge number of invoice lines crosses the shuffle as a
    handful of partial sums and never fans out against its milestones.
    Every sum over ledger rows grouped at milestone grain or coarser is
    unchanged.  ``milestone_filter`` is applied to milestones before joining;
    ``priced_only`` keeps only milestones whose sale line has a subtotal.
    """
    milestones = scan_milestones(tasks)
    if milestone_filter is not None:
        milestones = milestone_filter(milestones)
    sales = scan_sale_lines(sale_lines)
    if priced_only:
        sales = sales.where(F.col("sale_price_subtotal").isNotNull())
        priced = milestones.join(sales, "sale_line_db_id", "inner")
    else:
        priced = attach_sale_lines(milestones, sales)
    totals = credited_totals(scan_invoice_lines(move_lines))
    return attach_invoice_lines(priced, totals.withColumnRenamed("lines", "credited_lines"))


def milestone_credits(tasks: DataFrame, move_lines: DataFrame, keys: list,
                      milestone_filter=None, line_filter=None) -> DataFrame:
    """Invoice amounts and line counts credited to each milestone, per ``keys``.

    ``keys`` are columns of ``scan_invoice_lines`` (such as the invoice date
    or currency).  Lines are summed per credited sale line and key before
    they meet the milestones, so the result equals grouping the ledger by
    milestone and keys, without materialising the milestone x line fan-out.
    Only milestones with at least one credited line appear.
    """
    milestones = scan_milestones(tasks)
    if milestone_filter is not None:
        milestones = milestone_filter(milestones)
    lines = scan_invoice_lines(move_lines).where(F.col("first_sale_line_id").isNotNull())
    if line_filter is not None:
        lines = line_filter(lines)
    totals = lines.groupBy("first_sale_line_id", *keys).agg(
        F.sum("invoice_amount").alias("invoice_amount"), F.count(F.lit(1)).alias("lines"))
    keyed = milestones.where(F.col("sale_line_db_id").isNotNull())
    return keyed.join(totals, keyed["sale_line_db_id"] == totals["first_sale_line_id"], "inner") \
        .drop("first_sale_line_id")
