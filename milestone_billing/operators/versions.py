"""Version-log operators: current state, first versions, state as known at.

Each ERP export is an append log in which a record is written again whenever
it changes; rows equal in ``id`` and ``write_date`` are identical copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _pick_one(df: DataFrame, key: str, order: str, latest: bool) -> DataFrame:
    # row_number over (key, order) with a filter on rank 1 is planned with a
    # map-side WindowGroupLimit, so copies and superseded versions are
    # dropped before the shuffle on the key, which then sorts only survivors.
    ordering = F.col(order).desc() if latest else F.col(order).asc()
    w = Window.partitionBy(key).orderBy(ordering)
    return (df.where(F.col(key).isNotNull() & F.col(order).isNotNull())
            .withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") == 1)
            .drop("__rn"))


def latest_versions(df: DataFrame, key: str = "id", order: str = "write_date") -> DataFrame:
    """One row per key: its row with the greatest ``order`` value."""
    return _pick_one(df, key, order, latest=True)


def first_versions(df: DataFrame, key: str = "id", order: str = "write_date") -> DataFrame:
    """One row per key: its row with the least ``order`` value."""
    return _pick_one(df, key, order, latest=False)


def known_at(df: DataFrame, moment: str | dt.datetime | None) -> DataFrame:
    """Only the versions written at or before ``moment`` (all when None)."""
    if moment is None:
        return df
    return df.where(F.col("write_date") <= F.lit(str(moment)).cast(T.TimestampType()))
