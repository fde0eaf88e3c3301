"""Packing of tokenised documents into sequences of fixed length.

Documents are tokenised where they lie; only the lengths of their pieces move
on.  Pieces are dealt evenly to groups of a few hundred thousand, and each
group is packed by itself: best fit in order of falling length gives a first
packing, and a local search then improves it.  The search hands one or two
pieces of an emptier sequence to a fuller one, in exchange for at most one
piece, whenever that raises the sum of the squared fills.  Fuller sequences
get full, and the emptiest run empty and go.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milestone_billing.llm.arrays import filled
from milestone_billing.llm.store import stored, table

SEQUENCE_TOKENS, END_OF_TEXT = 2048, 0
#: Pieces that are packed together; a group wastes a part of one sequence at most.
GROUP_PIECES = 250_000
TOKENIZER_FILE = "byte_bpe_50k.json"
#: How the byte-level vocabulary splits a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PLAN = "piece int, start bigint, length bigint, ids_crc32 bigint"


def byte_level_encoder(path: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE file of the ``tokenizers`` library.

    Such a file writes each byte as a printable character: printable Latin-1
    as itself, the others, in order, as the characters from U+0100 on.  Merges
    have the order of their ids, so the vocabulary is all that is needed.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT) -> DataFrame:
    """One row per piece: ``(id_col, piece, start, length, ids_crc32)``.

    Each document's ids are followed by ``end``.  A document longer than
    ``capacity`` is cut into pieces of that length, of which the first may be
    shorter.  ``ids_crc32`` is the checksum of the ids as little-endian
    unsigned 32-bit integers.  A NULL text is an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        for batch in batches:
            rows, numbers, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(filled(batch.column(1))):
                ids = encoder.encode(text.as_py(), allowed_special="all")
                ids.append(end)
                content = memoryview(np.array(ids, dtype="<u4").tobytes())
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    numbers.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(content[4 * a:4 * b]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                [id_col, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string")).mapInArrow(
        run, f"`{id_col}` {kind}, {PLAN}")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Piece numbers by sequence: each piece, longest first, goes where it leaves least room."""
    by_room: dict[int, list[list[int]]] = defaultdict(list)
    sequences, rooms = [], 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        enough = rooms >> lengths[i]
        if enough:
            room = lengths[i] + (enough & -enough).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, []
            sequences.append(sequence)
        sequence.append(i)
        room -= lengths[i]
        if room:
            by_room[room].append(sequence)
            rooms |= 1 << room
    return sequences


class LocalSearch:
    """Exchanges between the sequences that have room left."""

    def __init__(self, sequences: list[list[int]], lengths: list[int], capacity: int) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.open = {n: s for n, s in enumerate(sequences)
                     if sum(map(lengths.__getitem__, s)) < capacity}
        self.room = {n: capacity - sum(map(lengths.__getitem__, s)) for n, s in self.open.items()}
        # holders[most][own]: sequences that can give a piece of length own (0: give nothing) for
        # pieces of up to most in all.
        self.holders: dict[int, dict[int, Counter]] = defaultdict(lambda: defaultdict(Counter))
        self.hopeless: set[tuple[int, int]] = set()
        for n in self.open:
            self._enter(n, 1)

    def _enter(self, n: int, by: int) -> None:
        for own in (0, *(self.lengths[i] for i in self.open[n])):
            holders = self.holders[own + self.room[n]]
            holders[own][n] += by
            if not holders[own][n]:
                del holders[own][n]
                if not holders[own]:
                    del holders[own]
                if not holders:
                    del self.holders[own + self.room[n]]

    def _partner(self, given: int, n: int) -> tuple[int, int] | None:
        """The fuller sequence that ``given`` tokens fill best, and the length it gives for them."""
        if (given, self.room[n]) in self.hopeless:
            return None
        for most in sorted(m for m in self.holders if m >= given):
            for own, holders in self.holders[most].items():
                if own < given and most - own <= self.room[n]:
                    for other in holders:
                        if other != n:
                            return other, own
        self.hopeless.add((given, self.room[n]))
        return None

    def _exchange(self, n: int, pieces: tuple[int, ...]) -> bool:
        given = sum(self.lengths[i] for i in pieces)
        found = self._partner(given, n)
        if not found:
            return False
        other, own = found
        for m in (n, other):
            self._enter(m, -1)
        back = next((i for i in self.open[other] if self.lengths[i] == own), None) if own else None
        for i in pieces:
            self.open[n].remove(i)
        self.open[other].extend(pieces)
        if back is not None:
            self.open[other].remove(back)
            self.open[n].append(back)
        self.room[n] += given - own
        self.room[other] -= given - own
        for m in (n, other):
            if self.open[m] and self.room[m]:
                self._enter(m, 1)
        self.hopeless.clear()
        return True

    def run(self, surplus: int) -> None:
        """Exchange until ``surplus`` sequences are empty or no exchange helps.

        Each exchange raises the sum of the squared fills, so this ends.
        """
        changed = True
        while changed and surplus > 0:
            changed = False
            # The emptiest first: it has the fewest pieces to find a place for.
            for n in sorted((n for n in self.open if self.open[n]), key=self.room.get, reverse=True):
                while surplus > 0 and self.open[n] and self.room[n]:
                    kinds = {self.lengths[i]: (i,) for i in self.open[n]}
                    for a, b in combinations(self.open[n], 2):
                        kinds.setdefault(self.lengths[a] + self.lengths[b], (a, b))
                    if not any(self._exchange(n, kinds[k]) for k in sorted(kinds, reverse=True)):
                        break
                    changed = True
                    surplus -= not self.open[n]


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Piece numbers by sequence, in as few sequences of ``capacity`` as the search finds."""
    sequences = best_fit(lengths, capacity)
    least = -(-sum(lengths) // capacity)
    if len(sequences) > least:
        LocalSearch(sequences, lengths, capacity).run(len(sequences) - least)
    return [s for s in sequences if s]


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
                group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Every row of ``pieces`` with its ``sequence_id`` and its ``offset`` there.

    ``length`` must lie between 1 and ``capacity``.  The pieces of a sequence
    follow each other without gaps, from offset 0 on.
    """
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        group = pa.Table.from_batches(held)
        lengths = group.column("length").to_pylist()
        number, offset = np.zeros((2, len(lengths)), dtype=np.int64)
        for n, sequence in enumerate(pack(lengths, capacity)):
            at = 0
            for i in sequence:
                number[i], offset[i] = n, at
                at += lengths[i]
        number += TaskContext.get().partitionId() << 32
        out = group.append_column("sequence_id", pa.array(number)).append_column(
            "offset", pa.array(offset))
        yield from out.to_batches(max_chunksize=10_000)

    groups = -(-pieces.count() // group_pieces)
    return pieces.repartition(max(groups, 1)).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    The result is the index from which a loader cuts its batches: tokens
    ``start`` to ``start + length`` of a document lie at ``offset`` of
    sequence ``sequence_id``.  NULL and empty texts have the end token alone.
    Repeated rows are packed each by itself; ids may be NULL.  An empty table
    gives no sequence.
    """
    return pack_pieces(stored(token_pieces(docs, tokenizer, id_col, text_col, capacity), "pieces"),
                       capacity)


def packed_documents(spark: SparkSession, export_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, by the tokenizer in ``TOKENIZER_DIR``."""
    return pack_documents(table(spark, export_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
