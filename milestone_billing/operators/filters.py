"""Row filters and null handling of the backlog."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milestone_billing.functions.measures import as_date


@dataclass(frozen=True)
class ExclusionRules:
    """Keywords that keep support and evolution work out of the backlog.

    A row is excluded when its upper-cased column contains any keyword of
    that column.  Defaults: milestone names containing ``SOPORTE``; project
    names containing ``EVOLUTIVO`` or ``SOPORTE``.
    """

    name: tuple[str, ...] = ("SOPORTE",)
    project_name: tuple[str, ...] = ("EVOLUTIVO", "SOPORTE")
    columns: dict = field(default_factory=dict)

    def by_column(self) -> dict[str, tuple[str, ...]]:
        return {"name": self.name, "project_name": self.project_name, **self.columns}


DEFAULT_RULES = ExclusionRules()


def due_since(df: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Rows due on or after ``cutoff``; there is no upper bound."""
    return df.where(F.col("date_to") >= as_date(cutoff))


def exclude_keywords(df: DataFrame, rules: ExclusionRules = DEFAULT_RULES) -> DataFrame:
    """Drop rows whose upper-cased text contains an excluded keyword; NULL text passes."""
    cond = F.lit(True)
    for column, words in rules.by_column().items():
        for word in words:
            hit = F.coalesce(F.upper(F.col(column)).contains(word), F.lit(False))
            cond = cond & ~hit
    return df.where(cond)


def drop_unpriced(df: DataFrame) -> DataFrame:
    """Drop milestones without a sale subtotal."""
    return df.where(F.col("sale_price_subtotal").isNotNull())


def fill_uninvoiced(df: DataFrame) -> DataFrame:
    """A missing invoice amount counts 0 and a missing invoice currency is ''."""
    return (df.withColumn("invoice_amount", F.coalesce(F.col("invoice_amount"), F.lit(0)))
            .withColumn("invoice_currency_name",
                        F.coalesce(F.col("invoice_currency_name"), F.lit(""))))


def keep_outstanding(df: DataFrame) -> DataFrame:
    """Groups with something left to invoice: ``percentage_to_invoice > 0``.

    A NULL percentage (zero subtotal, nothing invoiced) and -Infinity fail,
    +Infinity (net refund on a zero subtotal) passes.
    """
    return df.where(F.col("percentage_to_invoice") > 0)
