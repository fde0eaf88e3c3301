"""The billing backlog: what is left to invoice per milestone group, and by when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milestone_billing.functions.measures import (amount_to_invoice, days_to_invoice,
                                                  percentage_to_invoice)
from milestone_billing.functions.text import reminder_line
from milestone_billing.operators.aggregates import billing_rollup
from milestone_billing.operators.filters import (DEFAULT_RULES, ExclusionRules, due_since,
                                                 exclude_keywords, fill_uninvoiced,
                                                 keep_outstanding)
from milestone_billing.plans.inputs import Exports
from milestone_billing.plans.ledger import credited_ledger
from milestone_billing.schemas import BACKLOG_KEYS

DEFAULT_CUTOFF = "2024-01-01"

BACKLOG_COLUMNS = BACKLOG_KEYS + ["sale_price_subtotal", "invoice_amount", "amount_to_invoice",
                                  "percentage_to_invoice", "days_to_invoice"]
URGENCY_ORDER = ["days_to_invoice", "project_name", "name", "date_from",
                 "sale_currency_name", "invoice_currency_name"]


def backlog_filters(cutoff: str | dt.date, rules: ExclusionRules = DEFAULT_RULES):
    """The milestone-level filters of the backlog: due on or after the cutoff, no
    excluded keywords."""
    def apply(df: DataFrame) -> DataFrame:
        return exclude_keywords(due_since(df, cutoff), rules)
    return apply


def measure(groups: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Amount and fraction left to invoice and days until due, per group."""
    return groups.select(
        *BACKLOG_KEYS, "sale_price_subtotal", "invoice_amount",
        amount_to_invoice("sale_price_subtotal", "invoice_amount").alias("amount_to_invoice"),
        percentage_to_invoice("sale_price_subtotal", "invoice_amount")
        .alias("percentage_to_invoice"),
        days_to_invoice("date_to", as_of).alias("days_to_invoice"))


def backlog_groups(ledger: DataFrame, cutoff: str | dt.date, as_of: str | dt.date,
                   rules: ExclusionRules = DEFAULT_RULES) -> DataFrame:
    """Every backlog group with its measures, before the outstanding filter.

    ``ledger`` has the ledger's columns, at ledger grain or pre-aggregated to
    milestone x invoice currency.
    """
    kept = backlog_filters(cutoff, rules)(ledger)
    priced = kept.where(F.col("sale_price_subtotal").isNotNull())
    return measure(billing_rollup(fill_uninvoiced(priced)), as_of)


def billing_backlog(ledger: DataFrame, cutoff: str | dt.date, as_of: str | dt.date,
                    rules: ExclusionRules = DEFAULT_RULES) -> DataFrame:
    """Groups with something left to invoice (unordered; see ``order_by_urgency``)."""
    return keep_outstanding(backlog_groups(ledger, cutoff, as_of, rules))


def order_by_urgency(backlog: DataFrame) -> DataFrame:
    """Most urgent first: by days to the due date, then project and the other keys."""
    return backlog.orderBy(*URGENCY_ORDER)


def backlog_ledger(exports: Exports, cutoff: str | dt.date,
                   rules: ExclusionRules = DEFAULT_RULES) -> DataFrame:
    """Pre-aggregated ledger rows that can reach the backlog, filters applied early."""
    return credited_ledger(exports.current("project_tasks"), exports.current("order_lines"),
                           exports.current("move_lines"),
                           milestone_filter=backlog_filters(cutoff, rules), priced_only=True)


def backlog_from_exports(exports: Exports, cutoff: str | dt.date, as_of: str | dt.date,
                         rules: ExclusionRules = DEFAULT_RULES, outstanding: bool = True
                         ) -> DataFrame:
    groups = backlog_groups(backlog_ledger(exports, cutoff, rules), cutoff, as_of, rules)
    return keep_outstanding(groups) if outstanding else groups


def with_message(backlog: DataFrame) -> DataFrame:
    """Backlog rows with their reminder sentence."""
    return backlog.withColumn("message", reminder_line("name", "percentage_to_invoice",
                                                       "days_to_invoice"))
