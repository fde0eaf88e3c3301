"""Near-duplicate documents: 64-bit SimHash fingerprints compared at covering-code anchors.

The anchors are pairs of words of the binary Golay code (23 bits, covering
radius 3), one for each of two 23-bit parts of a fingerprint.  Every
fingerprint has one home, the anchor nearest to it, and is replicated to all
anchors within the covering radius plus the distance threshold.  Of two
fingerprints within the threshold, each therefore meets the other at its
home, so comparing per anchor finds every link.  There are 2**24 anchors, and
what is replicated grows in proportion to the number of distinct
fingerprints; copies share a fingerprint and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milestone_billing.llm.arrays import filled
from milestone_billing.llm.store import stored, table
from milestone_billing.operators.graph import connected_components

HASH_SEED = 42
#: Length, covering radius and generator polynomial of the Golay code.
CODE_BITS, CODE_RADIUS, CODE_GENERATOR = 23, 3, 0b110001110101
SHINGLE_WORDS, MAX_DISTANCE = 3, 2
_BITS_AT_ONCE = 1 << 16


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    A bit is set if more than half of the shingles' hashes have it set.
    Shingles count as often as they occur; a text with fewer words than a
    shingle is one shingle.
    """
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    shingles = map(b" ".join, zip(*(found[i:] for i in range(min(words, len(found))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _BITS_AT_ONCE):
        part = hashes[at:at + _BITS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint as a signed 64-bit integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(text.as_py(), words) for text in filled(
                batch.column(1))), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")
                       ).mapInArrow(run, f"id {kind}, fingerprint bigint")


class Anchors:
    """The code words near a 23-bit value, by how far beyond the covering radius they lie."""

    def __init__(self, distance: int) -> None:
        self.distance = distance
        rest = np.zeros(CODE_BITS, dtype=np.int64)
        for bit in range(CODE_BITS):
            value = 1 << bit
            for high in range(CODE_BITS - 1, CODE_BITS - 13, -1):
                if value >> high & 1:
                    value ^= CODE_GENERATOR << (high - 11)
            rest[bit] = value
        self._rest = rest
        self._near = []
        for beyond in range(distance + 1):
            weights = range(CODE_RADIUS + 1) if beyond == 0 else [CODE_RADIUS + beyond]
            errors = np.array([sum(1 << b for b in bits) for weight in weights
                               for bits in combinations(range(CODE_BITS), weight)], dtype=np.int64)
            of = self.remainder(errors)
            order = np.argsort(of, kind="stable")
            self._near.append((errors[order], np.searchsorted(of[order], np.arange(2049))))

    def remainder(self, values: np.ndarray) -> np.ndarray:
        """What is left of each value after division by the code's generator."""
        out = np.zeros(len(values), dtype=np.int64)
        for bit in range(CODE_BITS):
            out ^= (values >> bit & 1) * self._rest[bit]
        return out

    def of(self, prints: np.ndarray, beyond: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """``(row, anchor)`` for the anchors that lie ``beyond`` the radius in the two parts."""
        parts, firsts, counts, errors = [], [], [], []
        for i, far in enumerate(beyond):
            part = (prints >> np.uint64(CODE_BITS * i)).astype(np.int64) & ((1 << CODE_BITS) - 1)
            patterns, starts = self._near[far]
            rest = self.remainder(part)
            parts.append(part)
            errors.append(patterns)
            firsts.append(starts[rest])
            counts.append(starts[rest + 1] - starts[rest])
        number = counts[0] * counts[1]
        rows = np.repeat(np.arange(len(prints)), number)
        place = np.arange(len(rows)) - np.repeat(np.cumsum(number) - number, number)
        words = []
        for i, step in enumerate((place // np.maximum(counts[1][rows], 1),
                                  place % np.maximum(counts[1][rows], 1))):
            words.append((parts[i][rows] ^ errors[i][firsts[i][rows] + step]) >> 11)
        return rows, words[0] << 12 | words[1]

    def within(self) -> list[tuple[int, int]]:
        """The excess distances of the two parts that a link may have."""
        return [(a, b) for a in range(self.distance + 1) for b in range(self.distance + 1 - a)]


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(src, dst)`` for distinct ``fingerprint`` values that differ in ``distance`` bits or fewer."""
    def place(home: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            anchors = Anchors(distance)
            for batch in batches:
                values = batch.column(0).to_numpy(zero_copy_only=False)
                for beyond in [(0, 0)] if home else anchors.within():
                    rows, anchor = anchors.of(values.view(np.uint64), beyond)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor.astype(np.int32)), pa.array(values[rows])],
                        ["anchor", "fingerprint"])
        return prints.select("fingerprint").mapInArrow(run, "anchor int, fingerprint bigint")

    homes, replicas = place(True).alias("h"), place(False).alias("r")
    apart = F.bit_count(F.col("h.fingerprint").bitwiseXOR(F.col("r.fingerprint")))
    return (replicas.join(homes, (F.col("h.anchor") == F.col("r.anchor"))
                          & (F.col("h.fingerprint") < F.col("r.fingerprint"))
                          & (apart <= distance))
            .select(F.col("h.fingerprint").alias("src"), F.col("r.fingerprint").alias("dst")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(id_col, fingerprint, component_id)``: the group of near-duplicates of every row.

    Two documents are linked if their fingerprints differ in ``distance``
    bits or fewer, and a group is all that links reach.  Its
    ``component_id`` is the least id in it.  NULL and empty texts have the
    fingerprint 0 and are linked like any other.  Rows with a NULL id belong
    to a group without lending it an id; a group with no id at all has a
    NULL ``component_id``.  Repeated rows are each returned.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct")
    component = connected_components(links(distinct, distance))
    linked = distinct.join(component, distinct["fingerprint"] == component["node"])
    groups = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_linked = component.join(groups, "component").select(
        F.col("node").alias("fingerprint"), "component_id")
    of_print = distinct.join(of_linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(of_print, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each document's fingerprint, in hexadecimal, and its group of near-duplicates."""
    groups = near_duplicate_groups(table(spark, export_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                         .alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each group of near-duplicates, the one with the least id, with all its columns.

    Rows with a NULL id stay only where no other row of their group has an id.
    Of rows equal in id and text, one stays.
    """
    own_id, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    # The hash tells rows apart that have the same id or none.
    place = F.struct(own_id.isNull().alias("last"), own_id.alias("id"),
                     F.xxhash64(F.coalesce(text, F.lit(""))).alias("hash"))
    groups = near_duplicate_groups(docs.select(place.alias("place"), text.alias("text")), "place",
                                   "text", words, distance)
    keepers = groups.groupBy("component_id").agg(F.lit(1).alias("one")).select(
        F.col("component_id.id").alias("keeper"), F.col("component_id.hash").alias("keeper hash"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       place["id"].alias("id"), place["hash"].alias("hash"))
    return (rows.join(keepers, (F.col("hash") == F.col("keeper hash"))
                      & F.col("id").eqNullSafe(F.col("keeper")), "left_semi")
            .dropDuplicates(["id", "hash"]).select("row.*"))
