"""Session helpers: sensible defaults and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "milestone-billing",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the billing jobs.

    Adaptive execution is on so that join strategies, partition counts and
    skewed join partitions are decided at run time from real sizes; all time
    handling is pinned to UTC because the ERP writes wall-clock text with no
    zone.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and the tables the jobs write.

    Jobs that cut lineage or keep state write below this folder, so it must
    be visible to every executor (HDFS, object store, NFS).  It is the
    cluster's ``spark.checkpoint.dir`` setting, or the folder given to
    ``SparkContext.setCheckpointDir``.  When neither is set, a local
    session uses a folder below its warehouse (``spark.sql.warehouse.dir``),
    and any other raises an error, as its executors may share no folder.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = f"{warehouse}/milestone_billing_work"
        sc.setCheckpointDir(f"{path}/checkpoints")
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")
