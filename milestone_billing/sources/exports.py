"""Read the raw ERP exports with their declared schemas.

An export folder holds one dataset per table, ``<folder>/<table>.parquet``
(a file or a folder of part files).  ``milestone_billing.sources.text_exports``
reads exports that arrive as JSON text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milestone_billing.schemas import RAW_SCHEMAS


def export_path(export_dir: str, table: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": "parquet", "json": "jsonl", "csv": "csv"}[fmt]
    return f"{export_dir.rstrip('/')}/{table}.{suffix}"


def read_records(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw export at ``path`` with the table's declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(path)


def known_by(rows: DataFrame, known_at: str | dt.datetime | None) -> DataFrame:
    """The versions written at or before ``known_at``; the filter reaches the Parquet scan."""
    if known_at is None:
        return rows
    return rows.where(F.col("write_date") <= F.lit(str(known_at)).cast(T.TimestampType()))


def read_export(spark: SparkSession, export_dir: str, table: str,
                known_at: str | dt.datetime | None = None) -> DataFrame:
    """Raw rows of one table from an export folder, as known at a moment if one is given."""
    return known_by(read_records(spark, export_path(export_dir, table), table), known_at)


def read_routes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The routing sheet as ``(route_seq, project, webhook)``.

    Columns are bound by header name, never by position, and extra columns
    are ignored.  Text is kept exactly: no trimming, and ``NA`` stays text.
    CSV exports must carry a ``route_seq`` column
    with the sheet row order, because a distributed CSV read has no row
    index.
    """
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = (spark.read.option("header", True).option("multiLine", True)
               .option("escape", '"').option("inferSchema", False).csv(path))
    else:
        raise ValueError(f"unsupported routing sheet format: {fmt}")
    missing = {"route_seq", "project", "webhook"} - set(raw.columns)
    if missing:
        raise ValueError(f"routing sheet lacks columns: {sorted(missing)}")
    return raw.select(
        F.col("route_seq").cast(T.LongType()).alias("route_seq"),
        F.col("project").cast(T.StringType()).alias("project"),
        F.col("webhook").cast(T.StringType()).alias("webhook"),
    )
