"""Declared schemas of the raw ERP exports and of the decoded tables.

The exports are append logs of record versions.  A missing value is the text
``false`` and a many-to-one relation is JSON text ``[id, "label"]``, so every
relation, date and timestamp arrives as a string and is decoded by
``milestone_billing.functions.decode``.  Raw schemas are always passed to the
reader: nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "project_tasks": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("task_type", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("project_id", T.StringType()),
        T.StructField("date_from", T.StringType()),
        T.StructField("date_to", T.StringType()),
        T.StructField("sale_line_id", T.StringType()),
        T.StructField("write_date", T.TimestampType()),
    ]),
    "order_lines": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("create_date", T.StringType()),
        T.StructField("price_subtotal", T.DoubleType()),
        T.StructField("currency_id", T.StringType()),
        T.StructField("write_date", T.TimestampType()),
    ]),
    "moves": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("move_type", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("partner_id", T.StringType()),
        T.StructField("currency_rate", T.DoubleType()),
        T.StructField("write_date", T.TimestampType()),
    ]),
    "move_lines": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("sale_line_ids", T.ArrayType(T.LongType())),
        T.StructField("move_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("currency_id", T.StringType()),
        T.StructField("amount_currency", T.DoubleType()),
        T.StructField("write_date", T.TimestampType()),
    ]),
    "webhook_routes": T.StructType([
        T.StructField("route_seq", T.LongType()),
        T.StructField("project", T.StringType()),
        T.StructField("webhook", T.StringType()),
    ]),
}

# Per versioned table: relation columns and the name prefix of their decoded
# (id, label) pair, timestamp-text and date-text columns, money columns, and
# fields that must be present for a row to be valid.
VERSIONED_TABLES = ("project_tasks", "order_lines", "moves", "move_lines")

RELATIONS: dict[str, list[tuple[str, str]]] = {
    "project_tasks": [("project_id", "project"), ("sale_line_id", "sale_line")],
    "order_lines": [("order_id", "order"), ("currency_id", "currency")],
    "moves": [("partner_id", "partner")],
    "move_lines": [("move_id", "move"), ("currency_id", "currency")],
}
TIMESTAMP_TEXT: dict[str, list[str]] = {
    "project_tasks": ["date_from", "date_to"],
    "order_lines": ["create_date"],
    "moves": [],
    "move_lines": [],
}
DATE_TEXT: dict[str, list[str]] = {
    "project_tasks": [],
    "order_lines": [],
    "moves": ["invoice_date"],
    "move_lines": ["date"],
}
MONEY_COLUMNS: dict[str, list[str]] = {
    "project_tasks": [],
    "order_lines": ["price_subtotal"],
    "moves": [],
    "move_lines": ["amount_currency"],
}
REQUIRED: dict[str, list[str]] = {
    "project_tasks": ["id", "write_date", "task_type"],
    "order_lines": ["id", "write_date"],
    "moves": ["id", "write_date", "move_type"],
    "move_lines": ["id", "write_date"],
    "webhook_routes": ["route_seq", "project"],
}
# Text columns in which an empty cell means "left blank".
EMPTY_AS_NULL: dict[str, list[str]] = {"webhook_routes": ["webhook"]}

# Decoded column order of each table, as written by the ingest jobs.
DECODED_COLUMNS: dict[str, list[str]] = {
    "project_tasks": ["id", "task_type", "active", "display_name", "project_db_id",
                      "project_name", "date_from", "date_to", "sale_line_db_id",
                      "sale_line_name", "write_date"],
    "order_lines": ["id", "order_db_id", "order_name", "name", "create_date",
                    "price_subtotal", "currency_db_id", "currency_name", "write_date"],
    "moves": ["id", "name", "move_type", "state", "invoice_date", "partner_db_id",
              "partner_name", "currency_rate", "write_date"],
    "move_lines": ["id", "sale_line_ids", "move_db_id", "move_name", "date",
                   "currency_db_id", "currency_name", "amount_currency", "write_date"],
    "webhook_routes": ["route_seq", "project", "webhook"],
}

BACKLOG_KEYS = ["name", "project_name", "date_from", "date_to",
                "sale_currency_name", "invoice_currency_name"]
