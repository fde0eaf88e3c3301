"""ERP records as JSON text and the routing sheet as CSV, with unreadable lines kept.

The ERP answers with mixed types: a relation is ``false`` or ``[id, "label"]``,
and a date ``false`` or text.  Both kinds are read as text, in which form the
decoding functions expect them.  A line that is no record of its table, such as
one broken off by a failed transfer, must not pass for a record with missing
values, nor be lost.  So all lines are landed once as a Parquet table with two
partitions: sound records by column, and unreadable lines with their full text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milestone_billing.plans.inputs import Exports
from milestone_billing.schemas import RAW_SCHEMAS, VERSIONED_TABLES
from milestone_billing.sinks.partitions import path_exists
from milestone_billing.sources.exports import export_path, known_by, read_routes

UNREADABLE = "unreadable_text"


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """The fields of each line's JSON record, or its text as ``unreadable_text``.

    ``lines`` has ``value`` and ``file``.  Blank lines are passed over.  A
    line is unreadable if it is no JSON object, or if a value does not fit its
    field's type.  Fields that a record lacks are NULL, and unknown ones are
    ignored.  Timestamps without a zone are in UTC.
    """
    fields = T.StructType([*RAW_SCHEMAS[table], T.StructField(UNREADABLE, T.StringType())])
    record = F.from_json("value", fields, {"columnNameOfCorruptRecord": UNREADABLE,
                                           "timeZone": "UTC"})
    text = F.col("value")
    parsed = lines.where(F.trim(text) != "").select(
        "file", text, F.when(text.rlike(r"^\s*\{"), record).alias("record"))
    sound = F.col("record").isNotNull() & F.col(f"record.{UNREADABLE}").isNull()
    return parsed.select(
        *(F.when(sound, F.col(f"record.{c}")).alias(c) for c in RAW_SCHEMAS[table].names),
        F.when(~sound, text).alias(UNREADABLE), "file", sound.alias("readable"))


def land_records(spark: SparkSession, path: str, table: str, landed: str) -> None:
    """Parse the JSON Lines export at ``path`` and replace the landed table by its lines."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    parse_lines(lines, table).write.partitionBy("readable").mode("overwrite").parquet(landed)


@dataclass(frozen=True)
class TextExports(Exports):
    """An export folder of ``<table>.jsonl`` files and ``webhook_routes.csv``.

    ``land`` has to run before the tables are read; they are kept below
    ``landed``.
    """

    landed: str = ""

    def _landed(self, table: str) -> DataFrame:
        schema = T.StructType([*RAW_SCHEMAS[table], T.StructField(UNREADABLE, T.StringType()),
                               T.StructField("file", T.StringType()),
                               T.StructField("readable", T.BooleanType())])
        return self.spark.read.schema(schema).parquet(f"{self.landed}/{table}")

    def land(self, tables: tuple[str, ...] = VERSIONED_TABLES) -> TextExports:
        for table in tables:
            land_records(self.spark, export_path(self.export_dir, table, "json"), table,
                         f"{self.landed}/{table}")
        return self

    def raw(self, table: str) -> DataFrame:
        return known_by(self._landed(table).where("readable").select(*RAW_SCHEMAS[table].names),
                        self.known_at)

    def unreadable(self, table: str) -> DataFrame:
        """``(unreadable_text, file)`` for every line that is no record."""
        return self._landed(table).where(~F.col("readable")).select(UNREADABLE, "file")

    def routes(self) -> DataFrame:
        return read_routes(self.spark, export_path(self.export_dir, "webhook_routes", "csv"), "csv")

    def input_paths(self) -> list[str]:
        return [*(export_path(self.export_dir, t, "json") for t in VERSIONED_TABLES),
                export_path(self.export_dir, "webhook_routes", "csv")]

    def has_routes(self) -> bool:
        return path_exists(self.spark, export_path(self.export_dir, "webhook_routes", "csv"))
