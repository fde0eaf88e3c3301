"""What follows from the backlog: invoices to raise, and whether past reminders were right and worked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milestone_billing.functions.measures import as_date, percentage_to_invoice
from milestone_billing.jobs import DEFAULT_AS_OF, DEFAULT_CUTOFF
from milestone_billing.jobs.reference_sql import CURRENT_CTES, LEDGER_CTE, backlog_ctes, with_ctes
from milestone_billing.operators.aggregates import credited_totals, referenced_sale_lines
from milestone_billing.operators.ingest import decode_rows
from milestone_billing.operators.scans import scan_invoice_lines, scan_milestones
from milestone_billing.operators.versions import latest_versions
from milestone_billing.plans.backlog import backlog_filters, billing_backlog, with_message
from milestone_billing.plans.inputs import Exports
from milestone_billing.plans.ledger import credited_ledger
from milestone_billing.plans.past_runs import past_backlogs, run_moment
from milestone_billing.session import work_dir
from milestone_billing.sinks.partitions import read_partition, write_partition
from milestone_billing.sources.exports import export_path


def invoice_drafts(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                   as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Write and return the invoices to raise on ``as_of``, per sale order and currency.

    A draft has a line for each sale line of an overdue milestone that is not
    fully invoiced in its own currency.  Amounts in other currencies are not
    converted; ``other_currency`` says that there are some to look at.
    """
    exports = Exports(spark, export_dir)
    overdue = backlog_filters(cutoff)(scan_milestones(exports.current("project_tasks"))).where(
        (F.col("date_to") < as_date(as_of)) & F.col("name").isNotNull() & F.col("project_name").isNotNull())
    sales = (exports.current("order_lines").where("price_subtotal is not null and currency_name is not null")
             .join(referenced_sale_lines(overdue).toDF("id"), "id", "left_semi")
             .select("id", "order_db_id", "currency_name", "price_subtotal"))
    credited = credited_totals(scan_invoice_lines(exports.current("move_lines")))
    own = F.col("invoice_currency_name").eqNullSafe(F.col("currency_name"))
    billed = (sales.join(credited, sales["id"] == credited["first_sale_line_id"], "left")
              .groupBy("id", "order_db_id", "currency_name", "price_subtotal").agg(
                  F.coalesce(F.sum(F.when(own, F.col("invoice_amount"))), F.lit(0))
                  .cast("decimal(28,4)").alias("invoiced"),
                  F.coalesce(F.bool_or(~own & F.col("first_sale_line_id").isNotNull()), F.lit(False))
                  .alias("other_currency")))
    left = (F.col("price_subtotal") - F.col("invoiced")).cast("decimal(29,4)")
    line = F.struct(F.col("id").alias("sale_line_db_id"), left.alias("amount"))
    drafts = (billed.where(percentage_to_invoice("price_subtotal", "invoiced") > 0)
              .groupBy("order_db_id", "currency_name").agg(
                  F.array_sort(F.collect_list(line)).alias("lines"),
                  F.sum(left).cast("decimal(38,4)").alias("total"),
                  F.bool_or("other_currency").alias("other_currency")))
    path = f"{root or work_dir(spark) + '/billing'}/invoice_drafts"
    write_partition(drafts, path, as_of)
    return read_partition(spark, path, as_of, drafts.schema).drop("as_of")


def delivered_reminders(spark: SparkSession, export_dir: str) -> DataFrame:
    """The ``as_of`` and ``project_name`` of each reminder that some attempt delivered."""
    return (spark.read.parquet(export_path(export_dir, "reminder_deliveries"))
            .where(F.col("status").between(200, 299)).select("as_of", "project_name").distinct())


def corrected_lines(exports: Exports, as_of: str) -> DataFrame:
    """Today's version of each invoice line that the run of ``as_of`` knew or should have known.

    The run knew a line if some version was written before it, and should have
    known one dated up to ``as_of``, however late it was written.
    """
    raw = exports.raw("move_lines").where("id is not null and write_date is not null")
    first = F.min("write_date").over(Window.partitionBy("id"))
    known = F.col("first_written") <= F.lit(run_moment(as_of)).cast("timestamp")
    # The first moment is kept in the place of the last one, which nothing needs from here on.
    latest = latest_versions(raw.withColumn("first_written", first)).withColumn(
        "write_date", F.col("first_written"))
    lines = decode_rows(latest, "move_lines").withColumnRenamed("write_date", "first_written")
    return lines.where(known | (F.col("date") <= as_date(as_of)))


def reminder_corrections(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What delivered reminders of ``as_of`` said wrongly, and what they should have said.

    Tasks and sale lines are taken as they were that morning; invoice lines once
    as they were known then and once as corrected since.
    """
    then = Exports(spark, export_dir, known_at=run_moment(as_of))
    reached = delivered_reminders(spark, export_dir).where(F.col("as_of") == as_date(as_of)).select(
        "project_name")

    def of_reached(milestones: DataFrame) -> DataFrame:
        return backlog_filters(cutoff)(milestones).join(reached, "project_name", "left_semi")

    def messages(lines: DataFrame, said: bool) -> DataFrame:
        ledger = credited_ledger(then.current("project_tasks"), then.current("order_lines"), lines,
                                 milestone_filter=of_reached, priced_only=True)
        return with_message(billing_backlog(ledger, cutoff, as_of)).select(
            "project_name", "message", F.lit(said).alias("said"))

    both = messages(then.current("move_lines"), True).unionByName(
        messages(corrected_lines(Exports(spark, export_dir), as_of), False))
    one_sided = both.groupBy("project_name", "message").agg(
        F.bool_or("said").alias("said"), F.bool_and("said").alias("only_said")).where("said = only_said")
    return one_sided.groupBy("project_name").agg(
        F.array_sort(F.collect_list(F.when(F.col("said"), F.col("message")))).alias("withdrawn"),
        F.array_sort(F.collect_list(F.when(~F.col("said"), F.col("message")))).alias("corrected"))


def reminder_outcomes(spark: SparkSession, export_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per milestone in past backlogs: how often its project was reminded, and the wait for an invoice.

    The runs are the days in ``reminder_deliveries``.  ``next_invoice`` is the
    first invoice date after the first run that listed the milestone, by today's
    exports.
    """
    exports = Exports(spark, export_dir)
    # One value for each day on which reminders were sent, whatever the size of the log.
    runs = [row.as_of for row in spark.read.parquet(export_path(export_dir, "reminder_deliveries"))
            .where("as_of is not null").select("as_of").distinct().collect()]
    milestone = ["project_name", "name"]
    if not runs:
        return spark.createDataFrame([], "project_name string, name string, first_listed date, runs bigint, "
                                         "overdue_runs bigint, reminded bigint, next_invoice date, wait_days int")
    listed = past_backlogs(exports, cutoff, runs).groupBy(*milestone, "as_of").agg(
        F.bool_or(F.col("days_to_invoice") < 0).alias("overdue"))
    reached = delivered_reminders(spark, export_dir).withColumn("reached", F.lit(True))
    outcomes = listed.join(reached, ["as_of", "project_name"], "left").groupBy(*milestone).agg(
        F.min("as_of").alias("first_listed"), F.count("*").alias("runs"),
        F.count_if("overdue").alias("overdue_runs"), F.count("reached").alias("reminded"))
    # Invoice dates of a sale line are made distinct before they meet its milestones.
    invoiced = (scan_invoice_lines(exports.current("move_lines"))
                .where((F.col("invoice_amount") > 0) & (F.col("invoice_date") > as_date(min(runs))))
                .select(F.col("first_sale_line_id").alias("sale_line_db_id"), "invoice_date").distinct())
    dates = (scan_milestones(exports.current("project_tasks")).select(*milestone, "sale_line_db_id").distinct()
             .join(invoiced, "sale_line_db_id").select(*milestone, "invoice_date").distinct())
    following = (outcomes.select(*milestone, "first_listed").join(dates, milestone)
                 .where("invoice_date > first_listed")
                 .groupBy(*milestone).agg(F.min("invoice_date").alias("next_invoice")))
    return outcomes.join(following, milestone, "left").select(
        *milestone, "first_listed", "runs", "overdue_runs", "reminded", "next_invoice",
        F.datediff("next_invoice", "first_listed").alias("wait_days"))


INVOICE_DRAFTS_SQL = with_ctes(CURRENT_CTES, LEDGER_CTE, backlog_ctes(), f"""overdue AS (
  SELECT DISTINCT sale_line_db_id AS id FROM kept
  WHERE date_to < DATE '{DEFAULT_AS_OF}' AND name IS NOT NULL AND project_name IS NOT NULL
    AND sale_currency_name IS NOT NULL)""", """billed AS (
  SELECT s.id, s.order_db_id, s.currency_name, s.price_subtotal,
    coalesce(sum(-l.amount_currency) FILTER (WHERE l.currency_name = s.currency_name), 0) AS invoiced,
    count(l.id) FILTER (WHERE l.currency_name IS DISTINCT FROM s.currency_name) > 0 AS other_currency
  FROM sales s JOIN overdue USING (id) LEFT JOIN lines l ON l.first_sale_line_id = s.id
  GROUP BY s.id, s.order_db_id, s.currency_name, s.price_subtotal)""") + """
SELECT order_db_id, currency_name,
  list((id, price_subtotal - invoiced) ORDER BY id) AS lines,
  sum(price_subtotal - invoiced) AS total, bool_or(other_currency) AS other_currency
FROM billed
WHERE CASE WHEN price_subtotal = 0 THEN invoiced < 0
           ELSE 1.0 - CAST(invoiced AS DOUBLE) / CAST(price_subtotal AS DOUBLE) > 0 END
GROUP BY order_db_id, currency_name"""
