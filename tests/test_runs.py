"""Written outputs: reruns replace a date, a stopped run resumes without duplicates."""

import datetime as dt
import os

from golden import AS_OF, CUTOFF, EXPECTED_REPORT, write_exports
from pyspark.sql import functions as F

from milestone_billing.jobs.history import backfill_backlog_history
from milestone_billing.jobs.runs import (billing_report_export, daily_billing_run,
                                         reminder_delivery_log, reminder_outbox_write,
                                         reminder_send_queue, resume_billing_run,
                                         spreadsheet_report_export)
from milestone_billing.jobs.tables import ingest_order_lines
from milestone_billing.operators.positions import with_position
from milestone_billing.plans.inputs import Exports
from milestone_billing.plans.runs import read_outbox, write_ledger, write_report
from milestone_billing.schemas import RAW_SCHEMAS
from milestone_billing.sinks.partitions import (partition_complete, partition_path,
                                                read_csv_partition, write_csv_partition)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rerun_replaces_only_its_date(spark, scratch):
    folder = write_exports(spark, f"{scratch}/in")
    root = f"{scratch}/out"
    billing_report_export(spark, folder, cutoff=CUTOFF, as_of=AS_OF, root=root)
    other = billing_report_export(spark, folder, cutoff=CUTOFF, as_of="2024-06-02", root=root)
    # A cutoff after every due date leaves nothing: the date's report becomes empty.
    emptied = billing_report_export(spark, folder, cutoff="2030-01-01", as_of=AS_OF, root=root)
    assert emptied.count() == 0
    again = spark.read.parquet(partition_path(f"{root}/report", "2024-06-02"))
    assert again.count() == other.count() > 0


def test_daily_run_counts_and_missing_routes(spark, scratch):
    folder = write_exports(spark, f"{scratch}/in")
    counts = {r.output: r.rows for r in
              daily_billing_run(spark, folder, cutoff=CUTOFF, as_of=AS_OF,
                                root=f"{scratch}/out").collect()}
    assert counts["report"] == 7 and counts["outbox"] == 3 and counts["ledger"] > 17
    no_routes = f"{scratch}/in_no_routes"
    for t in ("project_tasks", "order_lines", "moves", "move_lines"):
        spark.read.parquet(f"{folder}/{t}.parquet").write.parquet(f"{no_routes}/{t}.parquet")
    counts = {r.output: r.rows for r in
              daily_billing_run(spark, no_routes, cutoff=CUTOFF, as_of=AS_OF,
                                root=f"{scratch}/out2").collect()}
    assert counts["report"] == 7 and counts["outbox"] == 0


def test_resume_after_each_stage_equals_one_run(spark, scratch):
    folder = write_exports(spark, f"{scratch}/in")
    full_root = f"{scratch}/full"
    daily_billing_run(spark, folder, cutoff=CUTOFF, as_of=AS_OF, root=full_root)
    expected = {name: _rows(spark.read.parquet(partition_path(f"{full_root}/{name}", AS_OF)))
                for name in ("ledger", "report", "outbox")}
    exports = Exports(spark, folder)
    for stage in ("none", "ledger", "report", "partial_outbox"):
        root = f"{scratch}/resume_{stage}"
        if stage in ("ledger", "report", "partial_outbox"):
            write_ledger(exports, root, AS_OF)
        if stage in ("report", "partial_outbox"):
            write_report(exports, root, CUTOFF, AS_OF)
        if stage == "partial_outbox":
            # An interrupted outbox write: some rows on disk, no commit marker.
            full = spark.read.parquet(partition_path(f"{full_root}/outbox", AS_OF))
            full.limit(1).write.mode("overwrite").parquet(partition_path(f"{root}/outbox",
                                                                         AS_OF))
            os.remove(partition_path(f"{root}/outbox", AS_OF) + "/_SUCCESS")
            assert not partition_complete(spark, f"{root}/outbox", AS_OF)
        out = resume_billing_run(spark, folder, cutoff=CUTOFF, as_of=AS_OF, root=root)
        assert out.groupBy("project_name").count().where(F.col("count") > 1).count() == 0
        for name in ("ledger", "report", "outbox"):
            got = _rows(spark.read.parquet(partition_path(f"{root}/{name}", AS_OF)))
            assert got == expected[name], (stage, name)
        assert _rows(out.drop("as_of")) == expected["outbox"]
        assert _rows(read_outbox(spark, root, AS_OF).drop("as_of")) == expected["outbox"]


def test_outputs_depend_only_on_their_own_inputs(spark, scratch, small_dir):
    folder = write_exports(spark, f"{scratch}/in")
    root = f"{scratch}/shared"
    expected = {(d, c): _rows(reminder_outbox_write(spark, d, cutoff=c, as_of=AS_OF,
                                                    root=f"{scratch}/clean_{i}"))
                for i, (d, c) in enumerate([(folder, CUTOFF), (small_dir, CUTOFF),
                                            (folder, "2030-01-01")])}
    assert expected[folder, CUTOFF] and not expected[folder, "2030-01-01"]
    daily_billing_run(spark, folder, cutoff=CUTOFF, as_of=AS_OF, root=root)
    for (source, cutoff), rows in expected.items():
        for write in (reminder_outbox_write, resume_billing_run):
            got = write(spark, source, cutoff=cutoff, as_of=AS_OF, root=root)
            assert _rows(got) == rows, (source, cutoff, write)


def test_backfill_clears_days_that_became_empty(spark, scratch):
    folder = write_exports(spark, f"{scratch}/in")
    days = {"start": "2024-06-01", "end": "2024-06-03", "root": scratch}
    assert backfill_backlog_history(spark, folder, cutoff=CUTOFF, **days).count() > 0
    assert backfill_backlog_history(spark, folder, cutoff="2030-01-01", **days).count() == 0
    assert backfill_backlog_history(spark, folder, cutoff=CUTOFF, **days).count() > 0


def test_ingest_quarantines_each_bad_row_once(spark, scratch):
    # Rows made up for this test: one sound, one for each way to be malformed.
    good = (1, '[5, "S5"]', "x", "2024-01-01 00:00:00", 10.0, '[1, "ARS"]', dt.datetime(2024, 1, 1))
    bad = {"id": (None, *good[1:]), "order_id": (2, "[5", *good[2:]),
           "create_date": (3, *good[1:3], "soon", *good[4:]),
           "price_subtotal": (4, *good[1:4], 1e30, *good[5:]),
           "currency_id": (5, *good[1:5], "ARS", good[6])}
    spark.createDataFrame([good, *bad.values()], RAW_SCHEMAS["order_lines"]).write.parquet(
        f"{scratch}/in/order_lines.parquet")
    typed = ingest_order_lines(spark, f"{scratch}/in", root=scratch)
    assert [r.id for r in typed.collect()] == [1]
    found = spark.read.parquet(f"{scratch}/order_lines_quarantine").collect()
    assert sorted(r.failed_field for r in found) == sorted(bad)


def test_delivery_log_lists_what_needs_follow_up(spark, scratch):
    folder = write_exports(spark, f"{scratch}/in")
    names = sorted(r.project_name for r in reminder_outbox_write(
        spark, folder, cutoff=CUTOFF, as_of=AS_OF, root=scratch).collect())
    assert len(names) == 3
    day, at = dt.date.fromisoformat(AS_OF), dt.datetime(2024, 6, 1, 9)
    # Attempts made up for this test: one project fails twice and then arrives, one never arrives.
    rows = [(1, day, names[0], at, 500), (2, day, names[0], at + dt.timedelta(minutes=1), None),
            (3, day, names[0], at + dt.timedelta(minutes=2), 204), (4, day, names[1], at, 404),
            (4, day, names[1], at, 404), (5, dt.date(2020, 1, 1), names[2], at, 204),
            (6, day, "nobody", at, 500)]
    spark.createDataFrame(rows, "attempt_id long, as_of date, project_name string, "
                          "attempted_at timestamp, status long").write.parquet(
        f"{folder}/reminder_deliveries.parquet")
    before = _rows(read_outbox(spark, scratch, AS_OF))
    assert reminder_delivery_log(spark, folder, cutoff="2030-01-01", as_of=AS_OF).count() == 0
    log = reminder_delivery_log(spark, folder, cutoff=CUTOFF, as_of=AS_OF)
    assert _rows(read_outbox(spark, scratch, AS_OF)) == before
    assert "webhook" not in log.columns
    got = {r.project_name: (r.state, r.attempts, r.failures, r.last_status) for r in log.collect()}
    assert got == {names[0]: ("delivered", 3, 2, 204), names[1]: ("failed", 1, 1, 404),
                   names[2]: ("unsent", 0, 0, None)}


def test_positions_over_many_partitions(spark):
    rows = [((i * 7919) % 1000 // 3, chr(97 + i % 5) + str(i)) for i in range(1000)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(7)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small partitions apart
    try:
        got = with_position(df, ["a", "b"])
        assert got.rdd.getNumPartitions() > 1
        assert [tuple(r) for r in got.collect()] == [(n + 1, *r) for n, r in enumerate(sorted(rows))]
        assert with_position(df.limit(0), ["a"]).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_values_survive_the_text_report(spark, scratch):
    texts = ["", " ", ' "a", ', "\n", "a\r\nb\r", "\t\u00a0x\u2003", "\\", '\\"', '"', "NA", "null", "#x",
             "\u6f22\U0001d4b3", "=1+1", "'", "\ufeff", "\x00", "1,5"]
    rows = [(i, t, float("inf") if i % 2 else -0.1 / (i + 3), dt.date(1900, 1, 1)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "position long, name string, share double, day date")
    write_csv_partition(df, scratch, AS_OF)
    got = read_csv_partition(spark, scratch, AS_OF, df.schema)
    assert sorted(tuple(r) for r in got.collect()) == rows


def test_spreadsheet_report(spark, scratch):
    folder = write_exports(spark, f"{scratch}/in")
    days = {"cutoff": CUTOFF, "root": f"{scratch}/out"}
    got = spreadsheet_report_export(spark, folder, as_of=AS_OF, **days).orderBy("position").collect()
    assert [(r.position, r.name, r.invoice_currency_name, r.message) for r in got] == \
        [(n + 1, e[0], e[2], e[7]) for n, e in enumerate(EXPECTED_REPORT)]
    other = spreadsheet_report_export(spark, folder, as_of="2024-06-02", **days)
    days["cutoff"] = "2030-01-01"
    assert spreadsheet_report_export(spark, folder, as_of=AS_OF, **days).count() == 0
    assert other.count() == len(got)


def test_send_queue_leaves_out_delivered_reminders(spark, scratch):
    folder = write_exports(spark, f"{scratch}/in")
    day, at = dt.date.fromisoformat(AS_OF), dt.datetime(2024, 6, 1, 9)
    # Attempts made up for this test.
    log = [(1, day, "Alfa", at, 500), (2, day, "Alfa", at, None), (3, dt.date(2024, 6, 2), "Alfa", at, 204),
           (4, day, "Beta", at, 204), (5, day, "Épsilon", at, 404)]
    schema = "attempt_id long, as_of date, project_name string, attempted_at timestamp, status long"
    path, days = f"{folder}/reminder_deliveries.parquet", {"cutoff": CUTOFF, "as_of": AS_OF}
    spark.createDataFrame(log, schema).write.parquet(path)
    got = reminder_send_queue(spark, folder, **days)
    outbox = reminder_outbox_write(spark, folder, root=scratch, **days).drop("as_of")
    assert _rows(got.drop("position")) == _rows(outbox)
    assert [(r.position, r.project_name) for r in got.collect()] == [(1, "Alfa"), (2, "Épsilon"), (3, "Beta ")]
    spark.createDataFrame([(6, day, "Alfa", at, 204), (6, day, "Alfa", at, 204)], schema).write.mode(
        "append").parquet(path)
    got = reminder_send_queue(spark, folder, **days).collect()
    assert [(r.position, r.project_name) for r in got] == [(1, "Épsilon"), (2, "Beta ")]
