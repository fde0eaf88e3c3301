"""Joins of the billing ledger and of the reminder routing.

Join strategy is left to Catalyst and adaptive execution: small sides are
broadcast only when their measured size is under the broadcast threshold,
large ones are sort-merge joined, and skewed partitions are split at run
time.  Two shapes are spelled out by hand because the optimizer cannot:

* rows whose join key is NULL never match, yet a shuffle would send all of
  them to one partition; they bypass the join instead;
* the milestone-to-invoice-line join is written as an inner join plus the
  milestones with no line, because adaptive skew handling can split a hot
  sale line only on an inner join's sides, not on the outer side's partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milestone_billing.functions.decode import strip_unicode


def _null_columns(df: DataFrame, like: DataFrame, skip: set[str]) -> list:
    return [F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema.fields
            if f.name not in skip]


def left_lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, N:1 or N:M.

    Left rows with a NULL key keep NULL right columns without entering the
    shuffle.  The right key column is dropped from the result.
    """
    right_cols = [c for c in right.columns if c != right_key]
    keyed = left.where(F.col(left_key).isNotNull())
    joined = keyed.join(right, keyed[left_key] == right[right_key], "left") \
        .select(*[keyed[c] for c in left.columns], *[right[c] for c in right_cols])
    unkeyed = left.where(F.col(left_key).isNull()).select(
        *left.columns, *_null_columns(left, right.select(*right_cols), set()))
    return joined.unionByName(unkeyed)


def attach_sale_lines(milestones: DataFrame, sale_lines: DataFrame) -> DataFrame:
    """Milestones with the subtotal, currency and creation time of their sale line."""
    return left_lookup(milestones, sale_lines, "sale_line_db_id", "sale_line_db_id")


def attach_invoice_rate(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoice lines with the exchange rate of their invoice (NULL if none)."""
    rates = invoices.select(F.col("id").alias("__move_id"), "currency_rate")
    return left_lookup(lines, rates, "move_db_id", "__move_id")


def attach_invoice_lines(milestones: DataFrame, lines: DataFrame,
                         milestone_key: str = "sale_line_db_id",
                         line_key: str = "first_sale_line_id") -> DataFrame:
    """Every milestone with every line credited to its sale line.

    Milestones without a credited line appear once with NULL line columns.
    Milestones sharing a sale line each receive all of its lines.
    """
    line_cols = [c for c in lines.columns if c != line_key]
    keyed = milestones.where(F.col(milestone_key).isNotNull())
    matched = keyed.join(lines, keyed[milestone_key] == lines[line_key], "inner") \
        .select(*[keyed[c] for c in milestones.columns], *[lines[c] for c in line_cols])
    line_keys = lines.select(F.col(line_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    unmatched = keyed.join(line_keys, keyed[milestone_key] == line_keys["__k"], "left_anti") \
        .unionByName(milestones.where(F.col(milestone_key).isNull()))
    empty = _null_columns(unmatched, lines.select(*line_cols), set())
    return matched.unionByName(unmatched.select(*milestones.columns, *empty))


def lines_for_sales(lines: DataFrame, keys: DataFrame, ids_col: str = "sale_line_ids",
                    key_col: str = "sale_line_db_id", line_id: str = "id") -> DataFrame:
    """Lines naming any key in ``ids_col``, each line once.

    The lists are exploded to (line id, sale line id) pairs, semi-joined to
    the key set, and the surviving line ids semi-join the lines back, so a
    line qualifies once however many of its elements match.
    """
    pairs = lines.select(F.col(line_id).alias("__line"), F.explode(ids_col).alias("__sl"))
    hits = pairs.join(keys.select(F.col(key_col).alias("__sl")), "__sl", "left_semi") \
        .select("__line").distinct()
    return lines.join(hits, lines[line_id] == hits["__line"], "left_semi")


def route_digests(digests: DataFrame, routes: DataFrame) -> DataFrame:
    """Digests with the webhook of their project; unrouted projects drop out.

    The digest's raw project name is stripped of Unicode white space and
    matched exactly (case counts) against the route keys, which are one row
    per project after ``latest_routes``.  A blank webhook means unrouted.
    """
    routed = routes.where(F.col("webhook").isNotNull() & (F.col("webhook") != "")) \
        .select(F.col("project").alias("__route_key"), "webhook")
    keyed = digests.withColumn("__key", strip_unicode("project_name"))
    return keyed.join(routed, keyed["__key"] == routed["__route_key"], "inner") \
        .drop("__key", "__route_key")
