"""The daily billing run: ledger, report and outbox for one analysis date.

Every output is a table partitioned by ``as_of`` below one root folder:

* ``ledger/as_of=D``  -- the milestone ledger used by the run;
* ``report/as_of=D``  -- every backlog row with its reminder sentence;
* ``outbox/as_of=D``  -- one addressed payload per routed project, with a
  message id equal for equal (as_of, project) so that a sender can skip
  messages it already delivered;
* ``runs/as_of=D``    -- the parameters and row counts of the run.

Webhook URLs are written only to the outbox; nothing here logs them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milestone_billing.functions.text import DEFAULT_WORDING, Wording, message_id
from milestone_billing.plans.backlog import (BACKLOG_COLUMNS, backlog_from_exports,
                                             with_message)
from milestone_billing.plans.inputs import Exports, PersistedTables
from milestone_billing.plans.ledger import ledger_from_exports
from milestone_billing.plans.reminders import project_reminders
from milestone_billing.sinks.partitions import (input_state, partition_complete, partition_rows,
                                                read_partition, write_partition)

OUTBOX_COLUMNS = ["project_name", "webhook", "payload", "min_days", "message_id", "as_of"]
OUTBOX_SCHEMA = T.StructType([
    T.StructField("project_name", T.StringType()), T.StructField("webhook", T.StringType()),
    T.StructField("payload", T.StringType()), T.StructField("min_days", T.IntegerType()),
    T.StructField("message_id", T.StringType())])
OUTPUTS = ("ledger", "report", "outbox")


def report_rows(exports: Exports, cutoff: str, as_of: str) -> DataFrame:
    """Backlog rows with their reminder sentence, routed or not."""
    return with_message(backlog_from_exports(exports, cutoff, as_of)) \
        .select(*BACKLOG_COLUMNS, "message")


def outbox_rows(exports: Exports, report: DataFrame, as_of: str, roles: dict | None,
                wording: Wording = DEFAULT_WORDING) -> DataFrame:
    """One payload per routed project; empty when the routing sheet is missing."""
    if not exports.has_routes():
        return exports.spark.createDataFrame([], OUTBOX_SCHEMA)
    reminders = project_reminders(report, exports.routes(), roles, wording)
    return reminders.select("project_name", "webhook", "payload", "min_days",
                            message_id(F.lit(str(as_of)), F.col("project_name"))
                            .alias("message_id"))


def made_from(exports: Exports, **parameters) -> str:
    """A digest of the export files and the parameters that an output depends on."""
    state = input_state(exports.spark, exports.input_paths())
    known_at = getattr(exports, "known_at", None)
    content = json.dumps([state, known_at, parameters], sort_keys=True, default=str)
    return hashlib.sha256(content.encode()).hexdigest()


def write_ledger(exports: Exports, root: str, as_of: str) -> str:
    return write_partition(ledger_from_exports(exports), f"{root}/ledger", as_of,
                           made_from(exports))


def write_report(exports: Exports, root: str, cutoff: str, as_of: str) -> str:
    return write_partition(report_rows(exports, cutoff, as_of), f"{root}/report", as_of,
                           made_from(exports, cutoff=cutoff, as_of=as_of))


def write_outbox(exports: Exports, root: str, cutoff: str, as_of: str, roles: dict | None,
                 wording: Wording = DEFAULT_WORDING) -> str:
    """Replace the outbox of ``as_of``.

    A report of the same date is read instead of computed anew if it was
    written from the same exports and parameters.
    """
    if partition_complete(exports.spark, f"{root}/report", as_of,
                          made_from(exports, cutoff=cutoff, as_of=as_of)):
        report = read_partition(exports.spark, f"{root}/report", as_of).drop("as_of")
    else:
        report = report_rows(exports, cutoff, as_of)
    return write_partition(outbox_rows(exports, report, as_of, roles, wording),
                           f"{root}/outbox", as_of,
                           made_from(exports, cutoff=cutoff, as_of=as_of, roles=roles,
                                     wording=asdict(wording)))


def record_run(spark: SparkSession, root: str, as_of: str, params: dict, counts: dict) -> str:
    """Write the parameters and row counts of a run as a one-row table."""
    row = [(str(as_of), json.dumps(params, sort_keys=True, default=str),
            json.dumps(counts, sort_keys=True), dt.datetime.now(dt.timezone.utc)
            .replace(tzinfo=None))]
    df = spark.createDataFrame(row, "as_of string, parameters string, counts string, "
                                    "finished_at timestamp")
    return write_partition(df, f"{root}/runs", as_of)


def daily_run(exports: Exports, root: str, cutoff: str, as_of: str, roles: dict | None,
              wording: Wording = DEFAULT_WORDING, resume: bool = False) -> dict[str, int]:
    """Write ledger, report and outbox for ``as_of``; return rows written per output.

    With ``resume``, complete outputs of the same exports and parameters are
    kept, and all others are redone, whole.
    """
    spark = exports.spark
    known = {"ledger": {}, "report": {"cutoff": cutoff, "as_of": as_of},
             "outbox": {"cutoff": cutoff, "as_of": as_of, "roles": roles,
                        "wording": asdict(wording)}}
    exports = PersistedTables(exports)
    writers = {
        "ledger": lambda: write_ledger(exports, root, as_of),
        "report": lambda: write_report(exports, root, cutoff, as_of),
        "outbox": lambda: write_outbox(exports, root, cutoff, as_of, roles, wording),
    }
    try:
        for name in OUTPUTS:
            if resume and partition_complete(spark, f"{root}/{name}", as_of,
                                             made_from(exports, **known[name])):
                continue
            writers[name]()
    finally:
        exports.release()
    counts = {name: partition_rows(spark, f"{root}/{name}", as_of) for name in OUTPUTS}
    record_run(spark, root, as_of, {"cutoff": str(cutoff), "as_of": str(as_of),
                                    "export_dir": getattr(exports, "export_dir", None),
                                    "roles": sorted((roles or {}).keys())}, counts)
    return counts


def read_outbox(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return read_partition(spark, f"{root}/outbox", as_of, OUTBOX_SCHEMA).select(*OUTBOX_COLUMNS)
