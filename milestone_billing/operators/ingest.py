"""Validate and decode raw export rows into typed rows.

``decode_rows`` turns one raw table into its typed form and names, for each
row, the first field that fails validation (NULL when the row is valid).
The ingest jobs split on that column: valid rows go to the typed table,
the others to a quarantine together with the failing field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milestone_billing.functions import decode as D
from milestone_billing.schemas import (DATE_TEXT, DECODED_COLUMNS, EMPTY_AS_NULL, MONEY_COLUMNS,
                                       RAW_SCHEMAS, RELATIONS, REQUIRED, TIMESTAMP_TEXT)

FAILED = "failed_field"


def decode_rows(raw: DataFrame, table: str) -> DataFrame:
    """Typed columns of ``table`` plus ``failed_field``.

    Missing values (``false``) and malformed values decode to NULL;
    ``failed_field`` names the first required field that is NULL or the first
    relation, date or timestamp text that is neither ``false`` nor well
    formed, or the first amount that no decimal can hold.
    """
    rels = RELATIONS.get(table, [])
    parsed = raw.select(
        "*",
        *[D.relation_parts(src).alias(f"__rel_{src}") for src, _ in rels],
        *[D.parse_timestamp(c).alias(f"__ts_{c}") for c in TIMESTAMP_TEXT.get(table, [])],
        *[D.parse_date(c).alias(f"__d_{c}") for c in DATE_TEXT.get(table, [])],
    )

    def ok_text(c: str, parsed_col: str):
        return F.col(c).isNotNull() & ((F.col(c) == F.lit(D.MISSING)) | F.col(parsed_col).isNotNull())

    checks = [(c, F.col(c).isNotNull()) for c in REQUIRED.get(table, [])]
    checks += [(src, D.relation_is_valid(src)) for src, _ in rels]
    checks += [(c, ok_text(c, f"__ts_{c}")) for c in TIMESTAMP_TEXT.get(table, [])]
    checks += [(c, ok_text(c, f"__d_{c}")) for c in DATE_TEXT.get(table, [])]
    checks += [(c, D.money_is_valid(c)) for c in MONEY_COLUMNS.get(table, [])]
    failed = F.coalesce(*[F.when(~ok, F.lit(name)) for name, ok in checks]) if checks else F.lit(None)

    out = {}
    for field in RAW_SCHEMAS[table].fieldNames():
        out[field] = F.col(field)
    for src, prefix in rels:
        out[f"{prefix}_db_id"] = F.col(f"__rel_{src}.id")
        out[f"{prefix}_name"] = F.col(f"__rel_{src}.name")
    for c in TIMESTAMP_TEXT.get(table, []):
        out[c] = F.col(f"__ts_{c}")
    for c in DATE_TEXT.get(table, []):
        out[c] = F.col(f"__d_{c}")
    for c in MONEY_COLUMNS.get(table, []):
        out[c] = D.money(c)
    for c in EMPTY_AS_NULL.get(table, []):
        out[c] = F.when(F.col(c) != "", F.col(c))
    cols = [out[name].alias(name) for name in DECODED_COLUMNS[table]]
    return parsed.select(*cols, failed.cast("string").alias(FAILED))


def valid_rows(raw: DataFrame, table: str) -> DataFrame:
    """Typed rows of the input rows that pass validation, repeats kept."""
    return decode_rows(raw, table).where(F.col(FAILED).isNull()).drop(FAILED)


def quarantined_rows(raw: DataFrame, table: str) -> DataFrame:
    """Raw rows that fail validation, unchanged, with the failing field and a reason."""
    fields = RAW_SCHEMAS[table].fieldNames()
    rels = RELATIONS.get(table, [])
    checks = [(c, F.col(c).isNotNull()) for c in REQUIRED.get(table, [])]
    checks += [(src, D.relation_is_valid(src)) for src, _ in rels]
    checks += [(c, D.timestamp_is_valid(c)) for c in TIMESTAMP_TEXT.get(table, [])]
    checks += [(c, D.date_is_valid(c)) for c in DATE_TEXT.get(table, [])]
    checks += [(c, D.money_is_valid(c)) for c in MONEY_COLUMNS.get(table, [])]
    failed = F.coalesce(*[F.when(~ok, F.lit(name)) for name, ok in checks]).cast("string")
    return (raw.select(*fields, failed.alias(FAILED))
            .where(F.col(FAILED).isNotNull())
            .withColumn("reason", F.concat(F.lit("missing or malformed "), F.col(FAILED))))
