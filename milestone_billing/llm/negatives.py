"""Hard negatives: for an anchor and each of its positives, the closest rows of other labels.

A negative has to be close to the anchor, yet clearly farther than the positive,
so each positive opens a window of scores below its own.  The windows of one
anchor overlap.  Their upper limits split the scores into disjoint slots, and the
tasks keep only the best few rows of each slot.  In descending order the slots
follow each other, so the rows of a window are the first ones of the suffix that
begins at its own slot.  One pass over the data thus answers all windows.

Anchors are taken in blocks and compared with all rows.  A task multiplies its
rows with a whole block at once and drops what cannot enter a slot any more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milestone_billing.llm.store import stored, table

POSITIVES, NEGATIVES = 5, 10
#: The window of a positive's score in which negatives lie, in percent.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Vector components are compared as whole steps of this size.
STEPS_PER_UNIT = 256
#: Anchors compared at once, and the scores that a task holds at a time.
BLOCK_ANCHORS, HELD_SCORES = 8_192, 1 << 21
FIRST_ROWS = 64
#: A score lower than any, and the highest one.
NONE, MOST = 1 - (1 << 63), (1 << 63) - 1024


def whole_steps(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, vectors)``: which rows have a sound vector, and these as whole numbers.

    A vector is sound if neither it nor a component is NULL, and all
    components are finite.  Shorter vectors are filled up with zeros.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy()
    vectors = np.zeros((len(column), int(lengths.max(initial=0))))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = values
    sound = np.isfinite(vectors).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sound)
    return rows, np.floor(STEPS_PER_UNIT * vectors[rows])


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers, up to 64 bits."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    # No partial sum exceeds the product of the two lengths.
    most = np.sqrt((left ** 2).sum(axis=1).max(initial=0) * (right ** 2).sum(axis=1).max(initial=0))
    kind = np.float32 if most < 1 << 23 else np.float64 if most < 1 << 52 else np.longdouble
    return left.astype(kind) @ right.astype(kind).T


@dataclass(frozen=True)
class Anchors:
    """The anchors of one block."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class Best:
    """The ``most`` best rows of each list, by falling score and then rising id.

    Only scores ``above`` a list's own limit count.  Rows must come in the
    order of their ids, so that a later one needs a higher score to enter.
    """

    def __init__(self, above: np.ndarray, most: int) -> None:
        self.above = above.copy()
        self.scores = np.full((len(above), most), NONE)
        self.ids = np.zeros((len(above), most), dtype=np.int64)

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched, own = np.unique(lists, return_inverse=True)
        most = self.scores.shape[1]
        own = np.concatenate([np.repeat(np.arange(len(touched)), most), own])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, own))
        own = own[order]
        # Each touched list had ``most`` places and got more rows, so it fills them again.
        best = order[np.arange(len(own)) - np.searchsorted(own, own) < most]
        self.scores[touched], self.ids[touched] = (x[best].reshape(-1, most) for x in (scores, ids))
        self.above[touched] = np.maximum(self.above[touched], self.scores[touched, -1])


def best_rows(rows: DataFrame, anchors: Anchors, above: np.ndarray, upto: np.ndarray, most: int,
              same_label: bool) -> DataFrame:
    """``(anchor_id, slot, score, id, rank)``: the best rows in each slot of each anchor.

    A slot holds the scores over ``above`` up to ``upto``; both have a row for
    each anchor and a column for each slot.  ``same_label`` looks for other
    rows of the anchor's label, and otherwise for rows of any other label.
    """
    slots = above.shape[1]
    sent = rows.sparkSession.sparkContext.broadcast((anchors, above.ravel(), upto))  # one block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, above, upto = sent.value
        best, size = Best(above, most), FIRST_ROWS
        for batch in batches:
            sound, vectors = whole_steps(batch.column(2))
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False)[sound] for i in (0, 1))
            at = 0
            while at < len(ids):
                part = slice(at, at + size)
                at += size
                scores = inner_products(anchors.vectors, vectors[part])
                wanted = (anchors.labels[:, None] == labels[part]) == same_label
                if same_label:
                    wanted &= anchors.ids[:, None] != ids[part]
                least = best.above.reshape(-1, slots).astype(scores.dtype)
                limit = upto.astype(scores.dtype)
                found = [np.nonzero(wanted & (scores > least[:, slot, None])
                                    & (scores <= limit[:, slot, None])) for slot in range(slots)]
                best.add(np.concatenate([a * slots + slot for slot, (a, _) in enumerate(found)]),
                         np.concatenate([scores[f] for f in found]).clip(-MOST, MOST).astype(np.int64),
                         np.concatenate([ids[part][r] for _, r in found]))
                # The first few rows set limits that most later ones do not reach.
                size = min(2 * size, max(1, HELD_SCORES // max(1, len(anchors.ids))))
        lists, place = np.nonzero(best.scores != NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.ids[lists // slots]), pa.array((lists % slots).astype(np.int32)),
             pa.array(best.scores[lists, place]), pa.array(best.ids[lists, place])],
            ["anchor_id", "slot", "score", "id"])

    found = rows.sortWithinPartitions("id").mapInArrow(
        run, "anchor_id long, slot int, score long, id long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def block_negatives(rows: DataFrame, anchors: Anchors, positives: int, negatives: int,
                    least_percent: int, most_percent: int) -> DataFrame:
    """The hard negatives of one block of anchors."""
    shape = (len(anchors.ids), 1)
    near = best_rows(rows, anchors, np.full(shape, NONE), np.full(shape, MOST), positives,
                     same_label=True).toArrow()  # a few rows for each anchor of the block
    place = np.searchsorted(anchors.ids, near.column("anchor_id").to_numpy())
    slot, score = near.column("rank").to_numpy() - 1, near.column("score").to_numpy()
    upto = np.full((len(anchors.ids), positives + 1), NONE)
    above = upto[:, :-1].copy()
    upto[place, slot] = most_percent * score // 100
    above[place, slot] = -(-least_percent * score // 100) - 1
    # A slot ends where that of the next positive begins.
    kept = best_rows(rows, anchors, np.maximum(above, upto[:, 1:]), upto[:, :-1], negatives,
                     same_label=False)
    # In descending order, the rows of a window are the first of all slots from its own on.
    merged = kept.groupBy("anchor_id").agg(F.array_sort(F.collect_list(
        F.struct("slot", (-F.col("score")).alias("order"), "id"))).alias("rows"))
    windows = rows.sparkSession.createDataFrame(near).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        (F.col("rank") - 1).alias("own"))
    inside = F.filter("rows", lambda row: (row["slot"] >= F.col("own")) & (
        -100 * row["order"] >= least_percent * F.col("positive_score")))
    return windows.join(merged, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score",
        F.posexplode(F.slice(inside, 1, negatives)).alias("place", "row")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"),
        F.col("row.id").alias("negative_id"), "positive_score",
        (-F.col("row.order")).alias("negative_score"))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
                   most_percent: int = MOST_PERCENT, id_col: str = "vec_id",
                   label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows for which ``is_anchor`` holds.  The positives of an
    anchor are the ``positives`` other rows of its label with the highest
    inner product, and the hard negatives of a positive are the ``negatives``
    best rows of other labels whose score lies between ``least_percent`` and
    ``most_percent`` of the positive's.  Equal scores are ordered by id.

    Rows with a NULL id or label or an unsound vector (see ``whole_steps``)
    take no part.  A repeated row is found each time, but never by itself, and
    is one anchor; of different rows with one id, the least is the anchor.
    Scores are exact up to 64 bits and end there.  An empty table, or one
    without anchors, gives an empty result.  Other columns are ignored.
    """
    known = rows.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                        F.col(f"`{label_col}`").alias("label"),
                        F.col(f"`{vector_col}`").alias("vector"), is_anchor.alias("anchor")).where(
        "id is not null and label is not null and vector is not null")
    rows, chosen = known.drop("anchor"), known.where("anchor").drop("anchor")
    blocks = max(1, -(-chosen.count() // BLOCK_ANCHORS))
    found = []
    for block in range(blocks):
        held = (chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).groupBy("id")
                .agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
                .orderBy("id").toArrow().combine_chunks())  # bounded by the size of a block
        sound, vectors = whole_steps(held.column("vector").combine_chunks())
        ids, labels = (held.column(c).to_numpy()[sound] for c in ("id", "label"))
        found.append(stored(block_negatives(rows, Anchors(ids, labels, vectors), positives, negatives,
                                            least_percent, most_percent), "negatives"))
    return reduce(DataFrame.unionByName, found)


def mined_hard_negatives(spark: SparkSession, export_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, where every seventh label is a wrong one."""
    rows = table(spark, export_dir, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives(rows, F.col("vec_id") % 100 == 0)
