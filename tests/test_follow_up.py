"""Invoice drafts, corrections and outcomes of reminders, against plainer ways and hand-made cases."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from golden import AS_OF, CUTOFF, write_exports
from oracle import diff, duck_rows

from milestone_billing.jobs import follow_up
from milestone_billing.jobs.history import backlog_as_known_at
from milestone_billing.jobs.reference_sql import CURRENT_CTES, LEDGER_CTE, with_ctes
from milestone_billing.plans.inputs import Exports
from milestone_billing.plans.past_runs import past_backlogs
from milestone_billing.schemas import BACKLOG_KEYS, RAW_SCHEMAS

DELIVERIES = "attempt_id long, as_of date, project_name string, attempted_at timestamp, status long"
MEASURES = [*BACKLOG_KEYS, "sale_price_subtotal", "invoice_amount", "percentage_to_invoice", "days_to_invoice"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _write(spark, folder, table, rows, schema=None):
    spark.createDataFrame(rows, schema or RAW_SCHEMAS[table]).write.mode("overwrite").parquet(
        f"{folder}/{table}.parquet")


def test_drafts_match_sql(spark, odd_dir, scratch):
    drafts = follow_up.invoice_drafts(spark, odd_dir, root=scratch)
    assert diff(drafts, odd_dir, follow_up.INVOICE_DRAFTS_SQL) == "" and drafts.count()


def test_drafts_by_hand(spark, scratch):
    folder = write_exports(spark, f"{scratch}/in")
    other = follow_up.invoice_drafts(spark, folder, CUTOFF, "2024-06-30", f"{scratch}/out")
    before = _rows(other)
    for _ in range(2):  # A second run replaces the drafts of its own date only.
        got = follow_up.invoice_drafts(spark, folder, CUTOFF, AS_OF, f"{scratch}/out")
    # Sale line 12 has no invoice line that names it first; 16 was refunded 40 with nothing sold.
    assert _rows(got) == [(112, "ARS", [(12, Decimal(500))], Decimal(500), False),
                          (116, "ARS", [(16, Decimal(40))], Decimal(40), False)]
    assert _rows(other) == before and {r[0] for r in before} == {111, 112, 113, 116, 119}
    by_order = {r[0]: r for r in before}
    # 13 is sold in USD and partly invoiced in ARS; the invoice line of 19 has no currency.
    assert by_order[113][2:] == ([(13, Decimal(200))], Decimal(200), True)
    assert by_order[119][2:] == ([(19, Decimal(400))], Decimal(400), True)


def test_past_backlogs_equal_those_known_each_morning(spark, odd_dir):
    days = [dt.date(2024, 12, 30), dt.date(2025, 1, 2), dt.date(2025, 3, 1), dt.date(2025, 6, 30)]
    got = past_backlogs(Exports(spark, odd_dir), "2024-01-01", days).cache()
    for day in days:
        expected = backlog_as_known_at(spark, odd_dir, as_of=str(day), known_at=f"{day} 09:00:00")
        assert _rows(got.where(got.as_of == day).select(MEASURES)) == _rows(expected.select(MEASURES))


@pytest.fixture()
def versions(spark, scratch):
    # A project made up for the test: one milestone whose invoice lines come, change and go.
    at = lambda day, hour=8, minute=0: dt.datetime(2025, 6, day, hour, minute)
    ars = '[1, "ARS"]'
    line = lambda i, amount, date, written, sale=5: (i, [sale], "false", date, ars, amount, written)
    task = lambda i, name, sale: (i, "milestone", True, name, '[1, "P"]', "false", "2025-06-04 00:00:00",
                                  f'[{sale}, "L"]', at(1))
    _write(spark, scratch, "project_tasks", [task(1, "A", 5), task(2, "B", 6)])
    _write(spark, scratch, "order_lines", [(i, '[9, "S"]', "L", "false", 100.0, ars, at(1)) for i in (5, 6)])
    _write(spark, scratch, "move_lines", [
        line(1, -50.0, "2025-06-02", at(2, 9)), line(1, -50.0, "2025-06-02", at(2, 9)),
        line(1, -50.0, "2025-06-02", at(4, 9, 1), sale=7),           # seen from the 5th on: not of this sale
        line(2, -100.0, "2025-06-05", at(20), sale=6),               # written late
        line(3, -10.0, "2025-06-25", at(25))])
    sent = lambda i, day, status, project="P": (i, dt.date(2025, 6, day), project, at(day, 10), status)
    _write(spark, scratch, "reminder_deliveries", [
        sent(1, 2, 500), sent(2, 2, 204), sent(2, 2, 204), sent(3, 3, None), sent(4, 5, 200), sent(5, 6, 204, "p"),
        sent(6, 21, 404)], DELIVERIES)
    return scratch


def test_corrections_by_hand(spark, versions):
    got = follow_up.reminder_corrections(spark, versions, as_of="2025-06-02")
    # The line of A went to another sale since; that of B has a later date, so B stays as told.
    assert _rows(got) == [("P", ["A, vence en 2 días y queda facturar un 50.0%"],
                           ["A, vence en 2 días y queda facturar un 100.0%"])]
    got = follow_up.reminder_corrections(spark, versions, as_of="2025-06-05")
    assert _rows(got) == [("P", ["B, queda facturar un 100.0%"], [])]
    for unsent in ("2025-06-03", "2025-06-06"):
        assert _rows(follow_up.reminder_corrections(spark, versions, as_of=unsent)) == []


def test_outcomes_by_hand(spark, versions):
    day = lambda n: dt.date(2025, 6, n)
    # Runs on the 2nd, 3rd, 5th, 6th and 21st; B was invoiced in full by the last one.
    assert _rows(follow_up.reminder_outcomes(spark, versions)) == [
        ("P", "A", day(2), 5, 3, 2, day(25), 23), ("P", "B", day(2), 4, 2, 2, day(5), 3)]
    _write(spark, versions, "reminder_deliveries", [], DELIVERIES)
    assert _rows(follow_up.reminder_outcomes(spark, versions)) == []


def test_outcomes_equal_one_backlog_per_run(spark, odd_dir):
    sent = spark.read.parquet(f"{odd_dir}/reminder_deliveries.parquet").collect()
    reached = {(r.as_of, r.project_name) for r in sent if r.status is not None and 200 <= r.status < 300}
    listed = defaultdict(dict)
    for day in sorted({r.as_of for r in sent if r.as_of}):
        for r in backlog_as_known_at(spark, odd_dir, as_of=str(day), known_at=f"{day} 09:00:00").collect():
            runs = listed[r.project_name, r.name]
            runs[day] = runs.get(day, False) or r.days_to_invoice < 0
    dates = defaultdict(set)
    for project, name, date in duck_rows(odd_dir, with_ctes(CURRENT_CTES, LEDGER_CTE) + """
            SELECT DISTINCT project_name, name, invoice_date FROM ledger
            WHERE invoice_amount > 0 AND invoice_date IS NOT NULL""")[1]:
        dates[project, name].add(date)
    expected = []
    for (project, name), runs in listed.items():
        first = min(runs)
        after = min((d for d in dates[project, name] if d > first), default=None)
        expected.append((project, name, first, len(runs), sum(runs.values()),
                         sum((day, project) in reached for day in runs), after, after and (after - first).days))
    assert _rows(follow_up.reminder_outcomes(spark, odd_dir)) == sorted(expected, key=repr) and expected
