"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short item shares few shingles with a long document, however whole it lies
there, so their MinHash sketches hardly ever agree.  Items are therefore
parted by size, and for each size every document is cut into blocks of that
length and sketched block by block.  An item and the block that holds it are
then of one size, and their sketches agree in some place.  Each such candidate
is verified by the exact share of the item's shingles that the document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milestone_billing.llm.arrays import byte_values, run_starts, span_hashes, text_parts, word_spans
from milestone_billing.llm.store import table

SHINGLE_WORDS, CONTAINMENT = 5, 0.8
#: Items are searched in blocks of about so many characters, each sent to all tasks.
BLOCK_CHARACTERS = 50_000_000
#: A sketch keeps the least hash in each of 2**7 ranges; 44 bits of a hash are kept.
SKETCH_BITS, HASH_BITS = 7, 44
SMALLEST_SIZE = 8


def shingles(column: pa.Array, words: int = SHINGLE_WORDS
             ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, hashes, where each row's begin)``: all shingles of runs of rows, in order.

    Letters count as lower case.  A text of fewer words than a shingle has none.
    """
    for first, data, offsets in text_parts(pc.utf8_lower(column)):
        starts, ends, rows = word_spans(data, offsets)
        hashes = span_hashes(byte_values(data), starts, ends)
        number = np.maximum(np.diff(rows) - words + 1, 0)
        begins = np.concatenate([[0], np.cumsum(number)])
        at = np.arange(begins[-1]) + np.repeat(rows[:-1] - begins[:-1], number)
        yield first, span_hashes(hashes, at, at + words), begins


def _least(keys: np.ndarray) -> np.ndarray:
    """Of keys of block number and hash, the least hash in each range of each block."""
    keys = np.sort(keys)
    return keys[run_starts(keys >> np.uint64(HASH_BITS - SKETCH_BITS))]


class Items:
    """The sketches of a block of items, by size, and their shingles."""

    def __init__(self, texts: list[str | None], containment: float) -> None:
        self.containment = containment
        self.shingles: list[np.ndarray] = []
        for _, hashes, begins in shingles(pa.array(texts, pa.string())):
            self.shingles += [np.unique(hashes[a:b]) for a, b in zip(begins, begins[1:])]
        # size -> (sorted hashes of all sketches of that size, the item of each)
        self.sketches: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        sizes = [max(SMALLEST_SIZE, 1 << (len(s) - 1).bit_length()) if len(s) else 0
                 for s in self.shingles]
        for size in {*sizes} - {0}:
            of = [i for i, s in enumerate(sizes) if s == size]
            parts = [_least(self.shingles[i] >> np.uint64(64 - HASH_BITS)) for i in of]
            hashes, item = np.concatenate(parts), np.repeat(of, [len(p) for p in parts])
            order = np.argsort(hashes, kind="stable")
            self.sketches[size] = hashes[order], item[order]

    def candidates(self, hashes: np.ndarray, begins: np.ndarray) -> set[tuple[int, int]]:
        """``(row, item)`` whose sketches agree somewhere."""
        out: set[tuple[int, int]] = set()
        number = np.diff(begins)
        place = np.arange(len(hashes)) - np.repeat(begins[:-1], number)
        low = np.uint64((1 << HASH_BITS) - 1)
        for size, (known, item) in self.sketches.items():
            blocks = np.concatenate([[0], np.cumsum(-(-number // size))])
            block = np.repeat(blocks[:-1], number) + place // size
            least = _least(block.astype(np.uint64) << np.uint64(HASH_BITS)
                           | hashes >> np.uint64(64 - HASH_BITS))
            first = np.searchsorted(known, least & low)
            hit = np.flatnonzero(known[np.minimum(first, len(known) - 1)] == least & low)
            row = np.searchsorted(blocks, least[hit] >> np.uint64(HASH_BITS), side="right") - 1
            last = np.searchsorted(known, least[hit] & low, side="right")
            for r, a, b in zip(row.tolist(), first[hit].tolist(), last.tolist()):
                out.update((r, i) for i in item[a:b].tolist())
        return out

    def inside(self, column: pa.Array) -> Iterator[tuple[int, int, float]]:
        """``(row, item, share)`` for each item of which a text holds enough shingles."""
        for first, hashes, begins in shingles(column):
            row, own = -1, hashes
            for r, i in sorted(self.candidates(hashes, begins)):
                if r != row:
                    row, own = r, np.unique(hashes[begins[r]:begins[r + 1]])
                wanted = self.shingles[i]
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                share = float(np.mean(own[at] == wanted))
                if share >= self.containment:
                    yield first + r, i, share


def find_items(docs: DataFrame, items: DataFrame, text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text",
               containment: float = CONTAINMENT) -> DataFrame:
    """Every row of ``docs`` with ``leaks``: ``(item, containment)`` for each item inside it.

    An item is inside a document that holds at least ``containment`` of its
    distinct five-word shingles.  NULL texts and texts of fewer than five
    words hold nothing and are in nothing.  Repeated rows and repeated items
    each count by themselves, and item ids may be NULL.  With no items,
    ``leaks`` is empty everywhere.  A column of ``docs`` named ``leaks`` is
    replaced.
    """
    kept = [c for c in docs.columns if c != "leaks"]
    place = kept.index(text_col)
    item_type = items.schema[item_id_col].dataType
    leaks = T.ArrayType(T.StructType([T.StructField("item", item_type),
                                      T.StructField("containment", T.DoubleType())]))
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("leaks", leaks)])
    out = docs.select(*(F.col(f"`{c}`") for c in kept),
                      F.array().cast(leaks).alias("leaks"))
    texts = items.select(F.col(f"`{item_id_col}`").alias("id"),
                         F.col(f"`{item_text_col}`").cast("string").alias("text"))
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARACTERS)
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        sent = docs.sparkSession.sparkContext.broadcast(
            ([r["id"] for r in rows], Items([r["text"] for r in rows], containment)))
        out = out.mapInArrow(_marker(sent, kept, place), schema)
    return out


def _marker(sent, kept: list[str], place: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, known = sent.value
        for batch in batches:
            found = list(known.inside(batch.column(place)))
            if found:
                leaks = batch.column(len(kept)).to_pylist()
                for row, item, share in found:
                    leaks[row].append({"item": ids[item], "containment": share})
                batch = pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(leaks, batch.column(len(kept)).type)],
                    [*kept, "leaks"])
            yield batch
    return run


def benchmark_leaks(spark: SparkSession, export_dir: str) -> DataFrame:
    """``(doc_id, item_id, containment)`` for each benchmark item inside a document."""
    docs = table(spark, export_dir, "documents").select("doc_id", "text")
    found = find_items(docs, table(spark, export_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), "leak.containment")
