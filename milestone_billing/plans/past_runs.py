"""The backlogs of many past runs at once.

A run of a day sees the versions written until its hour that morning.  Instead
of one backlog per day, each version gets the span of days whose runs see it;
spans are joined where they overlap, and only milestones that can reach a
backlog are repeated per run.  Spans go from ``since`` to the day before ``until``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milestone_billing.functions.measures import as_date, days_to_invoice, percentage_to_invoice
from milestone_billing.operators.aggregates import billing_rollup
from milestone_billing.operators.filters import fill_uninvoiced, keep_outstanding
from milestone_billing.operators.scans import (scan_invoice_lines, scan_milestones,
                                               scan_sale_lines)
from milestone_billing.plans.backlog import backlog_filters
from milestone_billing.plans.inputs import Exports

#: Time of day at which the daily run reads the exports.
RUN_TIME = "09:00:00"
#: End of the span of a version that nothing has replaced.
OPEN_END = "9999-12-31"


def run_moment(as_of: str | dt.date) -> str:
    """What the run of ``as_of`` knows: all versions written at or before this moment."""
    return f"{as_of} {RUN_TIME}"


def first_run_seeing(written: str | Column) -> Column:
    """The first day whose run sees a version written at ``written``."""
    late = F.date_format(written, "HH:mm:ss.SSSSSS") > f"{RUN_TIME}.000000"
    return F.date_add(F.to_date(written), F.when(late, 1).otherwise(0))


def version_spans(versions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Versions that some run from ``first`` to ``last`` sees as the current one, with their spans.

    Of copies, and of versions replaced before any run, none but the last stays.
    """
    following = F.lead("write_date").over(Window.partitionBy("id").orderBy("write_date"))
    return (versions.withColumn("until", F.coalesce(first_run_seeing(following), as_date(OPEN_END)))
            .withColumn("since", F.greatest(first_run_seeing("write_date"), as_date(first)))
            .where((F.col("since") < F.col("until")) & (F.col("since") <= as_date(last))))


def _running(changes: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Changes per key and day, added up from day to day, with the span of each sum."""
    days = Window.partitionBy(*keys).orderBy("since")
    return changes.groupBy(*keys, "since").agg(*(F.sum(c).alias(c) for c in sums)).select(
        *keys, "since", F.coalesce(F.lead("since").over(days), as_date(OPEN_END)).alias("until"),
        *(F.sum(c).over(days).alias(c) for c in sums))


def credited_spans(lines: DataFrame, first: dt.date) -> DataFrame:
    """Invoiced amount per credited sale line and currency over time.

    ``lines`` are versions with their spans.  Each adds its amount on its first
    day and takes it back at its end, so a hot sale line is summed before the
    shuffle.  Days on which a sale line has no invoice line are spans without
    currency and amount: together the spans of a sale line cover all days.
    """
    sign = F.explode(F.array(F.struct(F.col("since"), F.lit(1).alias("sign")),
                             F.struct(F.col("until").alias("since"), F.lit(-1).alias("sign"))))
    changes = (lines.where("first_sale_line_id is not null")
               .select("first_sale_line_id", "invoice_currency_name", "invoice_amount", sign.alias("at"))
               .select("first_sale_line_id", "invoice_currency_name", F.col("at.since").alias("since"),
                       (F.col("invoice_amount") * F.col("at.sign")).cast("decimal(18,4)")
                       .alias("invoice_amount"), F.col("at.sign").alias("lines")))
    per_day = changes.groupBy("first_sale_line_id", "invoice_currency_name", "since").agg(
        F.sum("invoice_amount").alias("invoice_amount"), F.sum("lines").alias("lines"))
    # The lines of all currencies together tell on which days a sale line has none.
    none = F.lit(None).cast("string").alias("invoice_currency_name")
    nothing = F.lit(0).cast("decimal(28,4)").alias("invoice_amount")
    no_lines = F.lit(0).cast("bigint").alias("lines")
    each = per_day.select("first_sale_line_id", F.explode(F.array(
        F.struct(F.lit(False).alias("of_all"), "invoice_currency_name", "since", "invoice_amount", "lines"),
        F.struct(F.lit(True).alias("of_all"), none, "since", nothing, "lines"),
        F.struct(F.lit(True).alias("of_all"), none, as_date(first).alias("since"), nothing, no_lines)))
        .alias("change")).select("first_sale_line_id", "change.*")
    running = _running(each, ["first_sale_line_id", "of_all", "invoice_currency_name"],
                       ["invoice_amount", "lines"])
    return running.where("since < until and of_all = (lines = 0)").drop("of_all", "lines")


def _overlapping(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str) -> DataFrame:
    """Rows with equal keys and a common span, which the result has as its own."""
    right = right.withColumnsRenamed({"since": "right_since", "until": "right_until"})
    common = ((left[left_key] == right[right_key]) & (F.col("since") < F.col("right_until"))
              & (F.col("right_since") < F.col("until")))
    return (left.join(right, common, how)
            .withColumn("since", F.greatest("since", "right_since"))
            .withColumn("until", F.least("until", "right_until"))
            .drop("right_since", "right_until"))


def past_backlogs(exports: Exports, cutoff: str | dt.date, runs: list[dt.date]) -> DataFrame:
    """The backlog rows of every run in ``runs``, with the run's ``as_of``.

    For each day they are the backlog as known that morning, with its keys,
    subtotal, amount, ``percentage_to_invoice`` and ``days_to_invoice``.
    """
    first, last = min(runs), max(runs)

    def seen(table: str, scan) -> DataFrame:
        spans = version_spans(exports.decoded(table), first, last)
        # The scans keep their own columns only, so the span travels as part of the id.
        tagged = spans.withColumn("id", F.struct("id", "since", "until"))
        return scan(tagged)

    def with_span(rows: DataFrame, key: str) -> DataFrame:
        return rows.withColumns({"since": F.col(f"{key}.since"), "until": F.col(f"{key}.until"),
                                 key: F.col(f"{key}.id")})

    milestones = backlog_filters(cutoff)(with_span(seen("project_tasks", scan_milestones), "id")).select(
        "name", "project_name", "date_from", "date_to", F.col("sale_line_db_id").alias("of_sale_line"),
        "since", "until")
    sales = with_span(seen("order_lines", scan_sale_lines), "sale_line_db_id").where(
        "sale_price_subtotal is not null").drop("create_date")
    lines = with_span(seen("move_lines", scan_invoice_lines), "line_id")
    priced = _overlapping(milestones, sales, "of_sale_line", "sale_line_db_id", "inner").drop("of_sale_line")
    billed = _overlapping(priced, credited_spans(lines, first), "sale_line_db_id", "first_sale_line_id",
                          "left")
    days = F.array(*(as_date(day) for day in sorted(runs)))
    listed = billed.withColumn("as_of", F.explode(F.filter(
        days, lambda day: (day >= F.col("since")) & (day < F.col("until")))))
    groups = billing_rollup(fill_uninvoiced(listed), "as_of")
    return keep_outstanding(groups.withColumns({
        "percentage_to_invoice": percentage_to_invoice("sale_price_subtotal", "invoice_amount"),
        "days_to_invoice": days_to_invoice("date_to", F.col("as_of"))}))
