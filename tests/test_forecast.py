"""The invoicing forecast against what was invoiced later, and the form of its schedule."""

from conftest import data_root
from pyspark.sql import functions as F

from milestone_billing.jobs.forecasts import backlog_clearance_forecast, invoice_delay_model
from milestone_billing.plans.forecast import LEAST_AGE, invoicing_shares, monthly_examples
from milestone_billing.plans.inputs import Exports


def _examples(spark, as_of):
    exports = Exports(spark, f"{data_root()}/sf0.01")
    return monthly_examples(exports.current("project_tasks"), exports.current("order_lines"),
                            exports.current("move_lines"), as_of)


def test_shares_of_one_year_hold_in_the_next(spark):
    past = _examples(spark, "2025-01-01")
    later = _examples(spark, "2026-01-01").join(invoicing_shares(past), "sale_currency_name")
    share = F.get("shares", F.col("age") - LEAST_AGE)
    model = later.groupBy("sale_currency_name").agg(
        F.sum("invoiced").alias("actual"), F.sum(F.col("open") * share).alias("model"))
    before = past.groupBy("sale_currency_name").agg(F.sum("invoiced").alias("same_as_before"))
    rows = model.join(before, "sale_currency_name").collect()
    assert len(rows) == 3
    # Amounts of different currencies cannot be added, so each counts by its relative error.
    assert (sum(abs(r.actual - r.model) / r.actual for r in rows)
            < sum(abs(r.actual - r.same_as_before) / r.actual for r in rows))


def test_forecast_spreads_over_months_and_stays_within_the_backlog(spark, small_dir):
    backlog = invoice_delay_model(spark, small_dir)
    open_by_currency = {r[0]: r[1] for r in backlog.groupBy("sale_currency_name").agg(
        F.sum("amount_to_invoice")).collect()}
    rows = backlog_clearance_forecast(spark, small_dir).collect()
    assert len({r.month for r in rows}) == 24 and all(r.expected_amount >= 0 for r in rows)
    assert all(r.cumulative_amount <= open_by_currency[r.sale_currency_name] for r in rows)
