"""Scans of the current ERP tables, cut to the fields the billing jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milestone_billing.functions import decode as D
from milestone_billing.functions.measures import invoiced_amount

CUSTOMER_MOVE_TYPES = ("out_invoice", "out_refund")


def scan_milestones(tasks: DataFrame) -> DataFrame:
    """Tasks of type ``milestone``, archived ones included.

    Dates become calendar dates without any zone shift; a missing date
    becomes 1900-01-01 so that it fails every due-date cutoff.
    """
    return (tasks.where(F.col("task_type") == "milestone")
            .select("id",
                    F.col("display_name").alias("name"),
                    F.coalesce(F.col("date_from").cast("date"),
                               F.lit(D.MISSING_DATE_SENTINEL).cast("date")).alias("date_from"),
                    F.coalesce(F.col("date_to").cast("date"),
                               F.lit(D.MISSING_DATE_SENTINEL).cast("date")).alias("date_to"),
                    "project_db_id", "project_name", "sale_line_db_id", "sale_line_name",
                    "active"))


def scan_sale_lines(order_lines: DataFrame) -> DataFrame:
    """Sale lines with the subtotal, currency and creation time they price milestones with."""
    return order_lines.select(
        F.col("id").alias("sale_line_db_id"), "create_date",
        F.col("price_subtotal").alias("sale_price_subtotal"),
        F.col("currency_name").alias("sale_currency_name"))


def scan_customer_invoices(moves: DataFrame) -> DataFrame:
    """Headers of customer invoices and refunds."""
    return (moves.where(F.col("move_type").isin(*CUSTOMER_MOVE_TYPES))
            .select("id", "move_type", "invoice_date", "partner_db_id", "partner_name",
                    "currency_rate"))


def scan_invoice_lines(move_lines: DataFrame) -> DataFrame:
    """Accounting lines with the sale line they credit (the first one named)."""
    return move_lines.select(
        F.col("id").alias("line_id"),
        D.first_sale_line("sale_line_ids").alias("first_sale_line_id"),
        "move_db_id",
        F.col("date").alias("invoice_date"),
        F.col("currency_name").alias("invoice_currency_name"),
        invoiced_amount("amount_currency").alias("invoice_amount"))
