"""The worked example: each milestone pins one rule of the backlog and reminders."""

import json

from golden import AS_OF, CUTOFF, EXPECTED_REPORT, write_exports
from milestone_billing.jobs.runs import billing_report_export, reminder_outbox_write


def test_report_messages(spark, scratch):
    folder = write_exports(spark, scratch)
    report = billing_report_export(spark, folder, cutoff=CUTOFF, as_of=AS_OF,
                                   root=f"{scratch}/out")
    got = {(r.name, r.invoice_currency_name): r.message for r in report.collect()}
    assert got == {(e[0], e[2]): e[7] for e in EXPECTED_REPORT}
    assert {str(r.as_of) for r in report.collect()} == {AS_OF}
