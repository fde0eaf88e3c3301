"""When open backlog rows will be invoiced, by row and by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milestone_billing.jobs import DEFAULT_AS_OF, DEFAULT_CUTOFF
from milestone_billing.plans.backlog import backlog_from_exports
from milestone_billing.plans.forecast import (clearance_forecast, expected_invoicing,
                                              invoicing_shares, monthly_examples, with_schedule)
from milestone_billing.plans.inputs import Exports
from milestone_billing.schemas import BACKLOG_KEYS


def _scheduled(spark: SparkSession, export_dir: str, cutoff: str, as_of: str) -> DataFrame:
    # Only what was known at the end of the analysis date.
    exports = Exports(spark, export_dir, known_at=f"{as_of} 23:59:59")
    examples = monthly_examples(exports.current("project_tasks"), exports.current("order_lines"),
                                exports.current("move_lines"), as_of)
    return with_schedule(backlog_from_exports(exports, cutoff, as_of), invoicing_shares(examples),
                         as_of)


def invoice_delay_model(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open backlog rows with the month by which half of what is left should be invoiced."""
    return expected_invoicing(_scheduled(spark, export_dir, cutoff, as_of), as_of).select(
        *BACKLOG_KEYS, "amount_to_invoice", "days_to_invoice", "predicted_delay_days",
        "expected_invoice_date")


def backlog_clearance_forecast(spark: SparkSession, export_dir: str,
                               cutoff: str = DEFAULT_CUTOFF, as_of: str = DEFAULT_AS_OF
                               ) -> DataFrame:
    """Per sale currency and month, how much of today's backlog is expected to be invoiced."""
    return clearance_forecast(_scheduled(spark, export_dir, cutoff, as_of), as_of)
