"""Reminders straight from the files that the ERP and the routing sheet deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milestone_billing.jobs import DEFAULT_AS_OF, DEFAULT_CUTOFF, DEFAULT_ROLES
from milestone_billing.plans.backlog import backlog_from_exports, with_message
from milestone_billing.plans.reminders import project_reminders
from milestone_billing.session import work_dir
from milestone_billing.sources.text_exports import TextExports


def reminders_from_text_exports(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                                as_of: str = DEFAULT_AS_OF, roles: dict | None = None,
                                root: str | None = None) -> DataFrame:
    """One reminder per routed project, from JSON records and a CSV routing sheet.

    The records are landed below ``root``, or the shared work folder, where
    lines that are no record stay for inspection; they change no reminder.
    """
    exports = TextExports(spark, export_dir, landed=f"{root or work_dir(spark) + '/landed'}")
    exports.land(("project_tasks", "order_lines", "move_lines"))
    report = with_message(backlog_from_exports(exports, cutoff, as_of))
    return project_reminders(report, exports.routes(), DEFAULT_ROLES if roles is None else roles)
