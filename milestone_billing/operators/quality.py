"""Export health: repeated rows, superseded versions, invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milestone_billing.functions.decode import MISSING
from milestone_billing.operators.ingest import quarantined_rows
from milestone_billing.schemas import RAW_SCHEMAS, RELATIONS

QUALITY_COLUMNS = ["table_name", "rows", "ids", "repeated_rows", "superseded", "invalid_rows",
                   "missing_relations"]


def export_quality(raw: DataFrame, table: str, invalid: DataFrame | None = None) -> DataFrame:
    """One row of counts for one raw export.

    Rows are first collapsed to distinct rows with their multiplicity, then
    to distinct (id, write_date) versions, then to ids; each step aggregates
    the previous one's output, so no step counts several distinct sets at
    once over the raw rows.
    """
    fields = RAW_SCHEMAS[table].fieldNames()
    key = fields[0]
    rels = [src for src, _ in RELATIONS.get(table, [])]
    missing_rel = F.lit(False)
    for src in rels:
        missing_rel = missing_rel | (F.col(src) == F.lit(MISSING))
    if invalid is None:
        invalid = quarantined_rows(raw, table)
    distinct_rows = raw.groupBy(*fields).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.coalesce(missing_rel, F.lit(False)).cast("int")).alias("missing"))
    version = [key, "write_date"] if "write_date" in fields else [key]
    versions = distinct_rows.groupBy(*version).agg(
        F.sum("n").alias("n"), F.sum(F.col("missing") * F.col("n")).alias("missing"),
        F.count(F.lit(1)).alias("distinct_rows"))
    per_id = versions.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"))
    zero = F.lit(0).cast("bigint")
    parts = (
        versions.select(F.col("n").alias("rows"), "distinct_rows",
                        F.col("missing").alias("missing_relations"),
                        zero.alias("ids"), zero.alias("versions"), zero.alias("invalid_rows"))
        .unionByName(per_id.select(zero.alias("rows"), zero.alias("distinct_rows"),
                                   zero.alias("missing_relations"), F.lit(1).cast("bigint")
                                   .alias("ids"), "versions", zero.alias("invalid_rows")))
        .unionByName(invalid.select(zero.alias("rows"), zero.alias("distinct_rows"),
                                    zero.alias("missing_relations"), zero.alias("ids"),
                                    zero.alias("versions"),
                                    F.lit(1).cast("bigint").alias("invalid_rows"))))
    sums = parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in
                       ["rows", "distinct_rows", "missing_relations", "ids", "versions",
                        "invalid_rows"]])
    superseded = (F.col("versions") - F.col("ids")) if "write_date" in fields else F.lit(0)
    return sums.select(
        F.lit(table).alias("table_name"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("ids").cast("bigint").alias("ids"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        superseded.cast("bigint").alias("superseded"),
        F.col("invalid_rows").cast("bigint").alias("invalid_rows"),
        F.col("missing_relations").cast("bigint").alias("missing_relations"))


def duplicate_versions(raw: DataFrame, table: str) -> DataFrame:
    """(id, write_date) versions exported more than once, with their copy count."""
    return (raw.where(F.col("id").isNotNull())
            .groupBy("id", "write_date").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.lit(table).alias("table_name"), "id", "write_date", "copies"))
