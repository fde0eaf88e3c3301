"""Where windows of a fixed number of words or bytes repeat in a corpus.

Every window is named by its anchor: of all short grams in it, the first with
the least hash.  Equal windows have equal anchors, and neighbouring windows
share theirs, so a text falls into stretches of windows with one anchor each.
Only a few numbers per stretch are shuffled:

* a stretch whose anchor occurs with no other surroundings is settled by
  counting its copies;
* the distinct stretches around one anchor are compared by a resolver, which
  gets their texts;
* an anchor with very many distinct stretches is settled window by window, so
  that no task gets an unbounded group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milestone_billing.llm.arrays import (sliding, byte_values, run_starts, span_hashes,
                                          text_parts, word_spans)
from milestone_billing.llm.store import stored

#: Distinct stretches around one anchor that are compared by their texts.
GROUP_STRETCHES = 5000
_PLACE_BITS = np.uint64(28)


@dataclass(frozen=True)
class Windows:
    """Windows of ``width`` words or bytes, with anchors of ``gram`` words or bytes."""

    width: int
    gram: int
    of_words: bool


@dataclass
class Units:
    """The words or bytes of a run of rows: where they lie, a value for each, and each row's first."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    values: np.ndarray
    rows: np.ndarray


def units(column: pa.Array, of_words: bool) -> Iterator[Units]:
    """The words or bytes of each run of rows."""
    for first, data, offsets in text_parts(column):
        values = byte_values(data)
        if of_words:
            starts, ends, rows = word_spans(data, offsets)
            yield Units(first, data, starts, ends, span_hashes(values, starts, ends), rows)
        else:
            at = np.arange(len(data) + 1)
            yield Units(first, data, at[:-1], at[1:], values, offsets)


def stretches(found: Units, windows: Windows) -> tuple[np.ndarray, ...]:
    """``(row, first window, number of windows, anchor, hash)`` of each stretch.

    The hash covers all words or bytes of the stretch's windows.
    """
    values, rows, width = found.values, found.rows, windows.width
    if len(values) < width:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    at = np.arange(len(values) - windows.gram + 1)
    grams = span_hashes(values, at, at + windows.gram)
    least = sliding(grams >> _PLACE_BITS << _PLACE_BITS | at.astype(np.uint64),
                     width - windows.gram + 1, True)
    anchor = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    inside = np.flatnonzero(row[:len(anchor)] == row[width - 1:])
    if not len(inside):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    # Windows across two rows are left out, so an anchor's windows may be cut there; a row
    # before or behind changes neither which windows a text has nor their anchors.
    new = np.r_[True, (np.diff(anchor[inside]) != 0) | (np.diff(row[inside]) != 0)]
    starts = np.flatnonzero(new)
    first = inside[starts]
    number = np.diff(np.append(starts, len(inside)))
    return (row[first], first - rows[row[first]], number, grams[anchor[first]].view(np.int64),
            span_hashes(values, first, first + number + width - 1).view(np.int64))


def find_stretches(texts: DataFrame, windows: Windows) -> DataFrame:
    """``(row, id, at, n, anchor, hash)`` of each stretch of the rows ``(row, id, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in units(batch.column(2), windows.of_words):
                row, at, n, anchor, hashes = stretches(found, windows)
                rows = pa.array(row + found.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32)),
                     pa.array(anchor), pa.array(hashes)],
                    ["row", "id", "at", "n", "anchor", "hash"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("row", "id", "text").mapInArrow(
        run, f"row bigint, id {kind}, at int, n int, anchor bigint, hash bigint")


def _cut(asked: DataFrame, texts: DataFrame, windows: Windows, apart: bool) -> DataFrame:
    """The content of the asked stretches or, with ``apart``, a hash of each of their windows."""
    kind = texts.schema["id"].dataType.simpleString()
    own = f"anchor bigint, hash bigint, id {kind}, copies bigint, n int"
    wanted = asked.groupBy("row").agg(F.collect_list(
        F.struct("anchor", "hash", "id", "copies", "n", "at")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            for found in units(batch.column(1), windows.of_words):
                rows = len(found.rows) - 1
                part = lists.slice(found.first, rows)
                items = part.flatten()
                row = np.repeat(np.arange(rows), np.diff(part.offsets.to_numpy()))
                first = found.rows[row] + items.field("at").to_numpy()
                n = items.field("n").to_numpy()
                names = ["anchor", "hash", "id", "copies", "n"]
                columns = [items.field(c) for c in names]
                if apart:
                    of = np.repeat(np.arange(len(n)), n)
                    k = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
                    at = first[of] + k
                    more = [pa.array(k.astype(np.int32)), pa.array(span_hashes(
                        found.values, at, at + windows.width).view(np.int64))]
                    yield pa.RecordBatch.from_arrays(
                        [*(c.take(pa.array(of)) for c in columns), *more], [*names, "k", "window"])
                    continue
                content, last = found.data.tobytes(), first + n + windows.width - 2
                texts_ = [content[a:b] for a, b in zip(found.starts[first], found.ends[last])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts_, pa.binary())],
                                                 [*names, "content"])

    # Rows equal in id and text have one key; any of them will do.
    joined = texts.join(wanted, "row").select(texts["id"], "text", "wanted")
    return joined.mapInArrow(run, own + (", k int, window bigint" if apart else ", content binary"))


Resolver = Callable[[pa.Table], pa.Table]


def _resolve(contents: DataFrame, resolver: Resolver, block_windows: int) -> DataFrame:
    """Apply ``resolver`` to blocks of whole groups of stretches with one anchor."""
    kind = contents.schema["id"].dataType.simpleString()
    schema = f"anchor bigint, hash bigint, start int, end int, owner {kind}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            anchors, n = batch.column(0).to_numpy(), batch.column(4).to_numpy()
            cuts, start = run_starts(anchors), 0
            for cut, windows_ in zip(cuts, np.add.reduceat(n, cuts) if len(cuts) else ()):
                if size >= block_windows and anchors[cut] != last:
                    held.append(batch.slice(start, cut - start))
                    yield from resolver(pa.Table.from_batches(held)).to_batches()
                    held, size, start = [], 0, cut
                size, last = size + windows_, anchors[cut]
            held.append(batch.slice(start))
        if size:
            yield from resolver(pa.Table.from_batches(held)).to_batches()

    return (contents.repartition("anchor").sortWithinPartitions("anchor", "id", "hash")
            .mapInArrow(run, schema))


def runs_of(of: np.ndarray, k: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of consecutive windows ``k`` of one stretch ``of``.

    Both are in ascending order; a run also ends where a value of ``same`` changes.
    """
    if not len(of):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = (np.diff(of) != 0) | (np.diff(k) != 1)
    for values in same:
        new |= values[1:] != values[:-1]
    starts = np.flatnonzero(np.r_[True, new])
    return starts, np.append(starts[1:], len(of)) - 1


def repeated_windows(texts: DataFrame, windows: Windows, resolver: Resolver,
                     block_windows: int, group_stretches: int = GROUP_STRETCHES) -> DataFrame:
    """``(row, id, start, end, owner)``: windows ``start`` to ``end`` - 1 of a row that repeat.

    ``texts`` has ``(row, id, text)`` with a key in ``row`` that equals only
    for rows equal in the others.  ``owner`` is the least id among all places
    of the window.  ``resolver`` gets stretches with their ``content``, in
    groups of one anchor, and returns ``(anchor, hash, start, end, owner)`` for
    their repeated windows.
    """
    places = stored(find_stretches(texts, windows), "stretches")
    kinds = places.groupBy("anchor", "hash").agg(
        F.min(F.struct("id", "row", "at")).alias("place"), F.first("n").alias("n"),
        F.count("*").alias("copies"))
    anchors = (kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("all"))
               .where("all > 1"))
    known = stored(kinds.join(anchors, "anchor").select(
        "anchor", "hash", "place.*", "n", "copies", "kinds"), "kinds")
    alone = known.where("kinds = 1").select(
        "anchor", "hash", F.lit(0).alias("start"), F.col("n").alias("end"), F.col("id").alias("owner"))
    few = _cut(known.where(f"kinds between 2 and {group_stretches}"), texts, windows, False)
    each = _cut(known.where(f"kinds > {group_stretches}"), texts, windows, True)
    often = each.groupBy("window").agg(F.min("id").alias("owner"), F.sum("copies").alias("all"))
    many = each.join(often.where("all > 1"), "window").select(
        "anchor", "hash", F.col("k").alias("start"), (F.col("k") + 1).alias("end"), "owner")
    found = alone.unionByName(_resolve(few, resolver, block_windows)).unionByName(many)
    return places.join(found, ["anchor", "hash"]).select(
        "row", "id", (F.col("at") + F.col("start")).alias("start"),
        (F.col("at") + F.col("end")).alias("end"), "owner")


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(row, id, text)`` with a key for each row; NULL texts are empty."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    return docs.select(F.xxhash64(F.col(f"`{id_col}`"), text).alias("row"),
                       F.col(f"`{id_col}`").alias("id"), text.alias("text"))


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Every row of ``texts`` with ``spans``, the list of its distinct ``(start, end)`` or NULL."""
    lists = spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return texts.join(lists, "row", "left").select("id", "text", "spans")


def covered_units(spans: pa.Array, found: Units, width: int) -> np.ndarray:
    """Which words or bytes lie in a window that ``spans`` names for their row."""
    part = spans.slice(found.first, len(found.rows) - 1)
    items = part.flatten()
    number = pc.fill_null(pc.list_value_length(part), 0).to_numpy()
    base = np.repeat(found.rows[:-1], number)
    steps = np.zeros(len(found.values) + 1, dtype=np.int64)
    np.add.at(steps, base + items.field("start").to_numpy(), 1)
    np.add.at(steps, base + items.field("end").to_numpy() + width - 1, -1)
    return np.cumsum(steps[:-1]) > 0
