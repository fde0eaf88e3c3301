"""Sampling and scalar-attachment helpers for the approximate reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def hash_fraction(seed: int, *cols: str | Column) -> Column:
    """A uniform number in [0, 1) that depends only on ``seed`` and the values of ``cols``.

    Rows with equal values draw the same number in every run, on every
    partitioning, so a sample chosen with it is repeatable.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def with_total(df: DataFrame, total: DataFrame, name: str) -> DataFrame:
    """Attach the single value of the one-row ``total`` to every row of ``df``.

    The one-row side is broadcast, so this is a map-side lookup whatever the
    size of ``df``.
    """
    one = total.select(F.lit(1).alias("__one"), F.col(total.columns[0]).alias(name))
    return (df.withColumn("__one", F.lit(1))
            .join(F.broadcast(one), "__one", "inner").drop("__one"))
