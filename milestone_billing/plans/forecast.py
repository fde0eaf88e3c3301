"""When the open backlog will be invoiced, learnt from how earlier backlogs were.

For each of the last months the model looks at what was open at its start and
at how much of that was invoiced in it.  The share depends on the sale currency
and on the months since the due date.  Shares of rare cases lean on the
currency's overall share, by their number of examples.  Applied month after
month, the shares turn an open amount into a schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milestone_billing.functions.measures import as_date, month_start
from milestone_billing.operators.scans import scan_milestones, scan_sale_lines

HISTORY_MONTHS, HORIZON_MONTHS = 12, 24
#: Months since the due date that are told apart; earlier and later ones count as the nearest.
LEAST_AGE, GREATEST_AGE = -3, 12
#: Examples at which a case counts as much as the currency's overall share.
PRIOR_EXAMPLES = 20


def age_in_months(due, month):
    """Months from the due date's month to ``month``, within the ages told apart."""
    months = F.months_between(month, month_start(due)).cast("int")
    return F.greatest(F.lit(LEAST_AGE), F.least(F.lit(GREATEST_AGE), months))


def monthly_examples(tasks: DataFrame, sale_lines: DataFrame, move_lines: DataFrame,
                     as_of: str) -> DataFrame:
    """``(sale_currency_name, age, open, invoiced)`` of each open sale line and past month."""
    this_month = month_start(as_date(as_of))
    due = (scan_milestones(tasks).where(F.col("sale_line_db_id").isNotNull())
           .groupBy("sale_line_db_id").agg(F.max("date_to").alias("date_to")))
    before = F.add_months(this_month, -HISTORY_MONTHS - 1)
    grid = (scan_sale_lines(sale_lines).join(due, "sale_line_db_id")
            .select("sale_line_db_id", "sale_currency_name", "sale_price_subtotal", "date_to",
                    F.explode(F.sequence(before, F.add_months(this_month, -1),
                                         F.expr("INTERVAL 1 MONTH"))).alias("month")))
    # All that was invoiced earlier counts in the month before the first one.
    invoiced = (move_lines.where(F.col("date") < this_month)
                .select(F.try_element_at("sale_line_ids", F.lit(1)).alias("sale_line_db_id"),
                        F.col("currency_name").alias("sale_currency_name"),
                        F.greatest(month_start("date"), before).alias("month"), "amount_currency")
                .groupBy("sale_line_db_id", "sale_currency_name", "month")
                .agg(F.sum(-F.col("amount_currency")).alias("invoiced")))
    earlier = (Window.partitionBy("sale_line_db_id").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, -1))
    amount = F.coalesce("invoiced", F.lit(0)).cast("double")
    return (grid.join(invoiced, ["sale_line_db_id", "sale_currency_name", "month"], "left")
            .withColumn("open", F.col("sale_price_subtotal").cast("double") - F.sum(amount)
                        .over(earlier))
            .where((F.col("month") > before) & (F.col("open") > 0))
            .select("sale_currency_name", age_in_months("date_to", F.col("month")).alias("age"),
                    "open", F.greatest(F.lit(0.0), F.least("open", amount)).alias("invoiced")))


def invoicing_shares(examples: DataFrame) -> DataFrame:
    """``(sale_currency_name, shares)``: the share invoiced in a month, by age from the least on."""
    cases = examples.groupBy("sale_currency_name", "age").agg(
        F.sum("invoiced").alias("invoiced"), F.sum("open").alias("open"), F.count("*").alias("n"))
    whole = Window.partitionBy("sale_currency_name")
    overall = F.sum("invoiced").over(whole) / F.sum("open").over(whole)
    share = ((F.col("n") * F.col("invoiced") / F.col("open") + PRIOR_EXAMPLES * F.col("overall"))
             / (F.col("n") + PRIOR_EXAMPLES))
    ages = F.sequence(F.lit(LEAST_AGE), F.lit(GREATEST_AGE))
    return (cases.withColumn("overall", overall)
            .groupBy("sale_currency_name")
            .agg(F.map_from_entries(F.collect_list(F.struct("age", share))).alias("known"),
                 F.first("overall").alias("overall"))
            .select("sale_currency_name", F.transform(ages, lambda a: F.coalesce(
                F.try_element_at("known", a), F.col("overall"))).alias("shares")))


def with_schedule(backlog: DataFrame, shares: DataFrame, as_of: str) -> DataFrame:
    """Backlog rows with ``schedule``: the part of the open amount invoiced in each coming month.

    The first month is the one after that of ``as_of``.  Currencies without
    history have a NULL schedule.
    """
    first = F.add_months(month_start(as_date(as_of)), 1)
    place = age_in_months("date_to", first) - LEAST_AGE
    last = GREATEST_AGE - LEAST_AGE

    def left_after(months):
        """What is still open after so many months."""
        return F.aggregate(F.sequence(F.lit(0), months), F.lit(1.0), lambda left, h: F.when(
            h == 0, left).otherwise(left * (1 - F.get("shares", F.least(
                F.col("place") + h - 1, F.lit(last))))))

    parts = F.transform(F.sequence(F.lit(1), F.lit(HORIZON_MONTHS)),
                        lambda h: left_after(h - 1) - left_after(h))
    return (backlog.join(shares, "sale_currency_name", "left").withColumn("place", place)
            .withColumn("schedule", F.when(F.col("shares").isNotNull(), parts))
            .drop("shares", "place"))


def expected_invoicing(scheduled: DataFrame, as_of: str) -> DataFrame:
    """Rows with the month by which half of the open amount is expected to be invoiced.

    ``expected_invoice_date`` is NULL where that lies beyond the horizon, and
    so is ``predicted_delay_days``, its distance from the due date.
    """
    sums = F.transform(F.sequence(F.lit(1), F.lit(HORIZON_MONTHS)), lambda h: F.aggregate(
        F.slice("schedule", F.lit(1), h), F.lit(0.0), lambda a, b: a + b))
    months = F.array_position(F.transform(sums, lambda s: s >= 0.5), F.lit(True)).cast("int")
    expected = F.when(months > 0, F.add_months(month_start(as_date(as_of)), months))
    return (scheduled.withColumn("expected_invoice_date", expected)
            .withColumn("predicted_delay_days", F.datediff("expected_invoice_date", "date_to")))


def clearance_forecast(scheduled: DataFrame, as_of: str) -> DataFrame:
    """Per sale currency and coming month: the part of today's backlog expected to be invoiced."""
    monthly = (scheduled.where(F.col("amount_to_invoice") > 0)
               .select("sale_currency_name", "amount_to_invoice",
                       F.posexplode("schedule").alias("ahead", "part"))
               .groupBy("sale_currency_name", F.add_months(month_start(as_date(as_of)),
                                                           F.col("ahead") + 1).alias("month"))
               .agg(F.sum(F.col("amount_to_invoice").cast("double") * F.col("part"))
                    .cast("decimal(38,4)").alias("expected_amount")))
    so_far = (Window.partitionBy("sale_currency_name").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("cumulative_amount",
                              F.sum("expected_amount").over(so_far).cast("decimal(38,4)"))
