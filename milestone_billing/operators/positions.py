"""Gapless positions in a global order, without one task that holds all rows."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milestone_billing.session import work_dir

#: ``monotonically_increasing_id`` is a partition's number times this, plus a row's place in it.
_PARTITION_IDS = 1 << 33


def with_position(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """``df`` sorted by ``order``, each row with its position from 1 on.

    The sorted partitions are counted, and a row's position is the number of
    rows in the partitions before its own plus its place there.  They are
    checkpointed first, so that both steps see the same partitions, also when
    an executor is lost.  Written to files, the rows keep their order: names of
    files sort like the positions in them.
    """
    work_dir(df.sparkSession)  # sets the folder for checkpoints
    placed = df.orderBy(*order).withColumn("__place", F.monotonically_increasing_id()).checkpoint()
    partition = F.floor(F.col("__place") / _PARTITION_IDS).cast("int")
    counts = dict(placed.groupBy(partition.alias("p")).count().collect())  # one row a partition
    before = list(accumulate((counts.get(p, 0) for p in range(max(counts, default=0))), initial=0))
    position = F.get(F.lit(before), partition) + F.col("__place") % _PARTITION_IDS + 1
    return placed.select(position.cast("long").alias(name), *df.columns)
