"""Byte strings that occur anywhere else in the corpus, found by merging Burrows-Wheeler transforms.

The stretches around one anchor are dealt into shards, and each shard gets its
own transform: for every depth, the symbols that precede its sorted strings.
Merging starts with one shard behind the other and refines this interleave
depth by depth, from the symbols alone; strings are never sorted again.  Where
a symbol changes within an interval, the interval parts, so what is still
together after the last depth has the whole string in common: a repeat.

A symbol is a block of bytes, not one byte, so that a string of 400 bytes is
merged in few rounds.  A shard's text is hashed on its own and then dropped:
a task holds symbols for the strings it merges, and not for all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milestone_billing.llm.arrays import byte_values, run_starts, span_hashes, text_parts
from milestone_billing.llm.repeats import (Windows, covered_units, keyed, repeated_windows, runs_of,
                                           units, with_spans)
from milestone_billing.llm.store import table

STRING_BYTES, ANCHOR_BYTES = 400, 200
#: Most bytes in a symbol, and strings from which on a merge takes no further anchor.
SYMBOL_BYTES, BLOCK_STRINGS = 50, 200_000


def symbol_places(width: int) -> list[tuple[int, int]]:
    """Where the symbols of a string of ``width`` bytes lie in it, the last one first."""
    return [(max(end - SYMBOL_BYTES, 0), end) for end in range(width, 0, -SYMBOL_BYTES)]


class Transform:
    """A shard's strings in sorted order, and the symbols that lead to it.

    ``preceding[d]`` holds, for the strings sorted by their last ``d`` symbols,
    the symbol before these.
    """

    def __init__(self, values: np.ndarray, strings: np.ndarray, width: int) -> None:
        order = np.arange(len(strings))
        self.preceding = []
        for start, end in symbol_places(width):
            symbols = span_hashes(values, strings + start, strings + end)[order]
            self.preceding.append(symbols)
            order = order[np.argsort(symbols, kind="stable")]
        self.order = order


def merge(shards: list[Transform]) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each string in the merged order, and the interval of equal strings it is in."""
    shard = np.repeat(np.arange(len(shards), dtype=np.int16), [len(s.order) for s in shards])
    interval = np.zeros(len(shard), dtype=np.int64)
    for depth in range(len(shards[0].preceding)):
        symbols = np.empty(len(shard), dtype=np.uint64)
        for i, one in enumerate(shards):
            symbols[shard == i] = one.preceding[depth]
        order = np.argsort(symbols, kind="stable")
        shard, symbols, interval = shard[order], symbols[order], interval[order]
        parts = (symbols[1:] != symbols[:-1]) | (interval[1:] != interval[:-1])
        interval = np.concatenate([[0], np.cumsum(parts)])
    return shard, interval


def _repeats(width: int):
    def resolve(block: pa.Table) -> pa.Table:
        """The strings of the stretches that occur twice or more."""
        n = block.column("n").to_numpy()
        stretch = np.repeat(np.arange(len(n)), n)
        k = np.arange(len(stretch)) - np.repeat(np.cumsum(n) - n, n)
        shards, cuts, row = [], [0], 0
        for chunk in block.column("content").chunks:
            for _, data, bounds in text_parts(chunk):
                own = n[row:row + len(bounds) - 1]
                cut = cuts[-1] + int(own.sum())
                strings = np.repeat(bounds[:-1], own) + k[cuts[-1]:cut]
                shards.append(Transform(byte_values(data), strings, width))
                cuts.append(cut)
                row += len(own)
        shard, interval = merge(shards)
        place = np.empty(len(stretch), dtype=np.int64)
        for i, (cut, one) in enumerate(zip(cuts, shards)):
            place[shard == i] = cut + one.order
        starts = run_starts(interval)
        places = np.add.reduceat(block.column("copies").to_numpy()[stretch[place]], starts)
        often = np.zeros(len(stretch), dtype=bool)
        often[place] = np.repeat(places > 1, np.diff(np.append(starts, len(interval))))
        found = np.flatnonzero(often)
        first, last = runs_of(stretch[found], k[found])
        rows = pa.array(stretch[found][first])
        return pa.table({"anchor": block.column("anchor").take(rows),
                         "hash": block.column("hash").take(rows),
                         "start": k[found][first].astype(np.int32),
                         "end": (k[found][last] + 1).astype(np.int32),
                         "owner": block.column("id").take(rows)})
    return resolve


def without_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             width: int = STRING_BYTES) -> DataFrame:
    """Every row without the bytes that lie in a string found anywhere else.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept``, the bytes left, in one piece.  A byte goes if it lies
    in a string of ``width`` bytes that also starts at another place of this or
    any other row; strings are judged on the texts as given, and all their
    places lose them.  A NULL text is an empty one.  Repeated rows are each
    other's copies, and ids may be NULL.
    """
    texts = keyed(docs, id_col, text_col)
    windows = Windows(width, min(ANCHOR_BYTES, width), False)
    spans = repeated_windows(texts, windows, _repeats(width), BLOCK_STRINGS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in units(batch.column(1), False):
                gone, rows = covered_units(batch.column(2), found, width), found.rows
                kept = [found.data[a:b][~gone[a:b]].tobytes() for a, b in zip(rows, rows[1:])]
                removed = np.concatenate([[0], np.cumsum(gone)])
                first = gone & ~np.concatenate([[False], gone[:-1]])
                edges = rows[:-1][np.diff(rows) > 0]
                first[edges] = gone[edges]
                spans_ = np.concatenate([[0], np.cumsum(first)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(found.first, len(kept)),
                     *(pa.array(np.diff(x).astype(np.int64))
                       for x in (rows, removed[rows], spans_[rows])), pa.array(kept, pa.binary())],
                    [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = texts.schema["id"].dataType.simpleString()
    return with_spans(texts, spans).mapInArrow(
        run, f"`{id_col}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeated_strings(spark: SparkSession, export_dir: str) -> DataFrame:
    """How much of each document occurs elsewhere, and a digest of the rest."""
    kept = without_repeated_strings(table(spark, export_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
