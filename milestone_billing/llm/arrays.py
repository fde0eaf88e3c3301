"""Vectorised text kernels over Arrow columns: words, hashes and windows.

The texts of a batch lie in one byte buffer.  Working on that buffer with
numpy finds words and hashes every window of a text in a few passes, with no
Python code per word.  Buffers are handled in parts of a quarter of a megabyte, so
the memory of a task depends on the longest text and not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The bytes that separate words: blank, tab, line feed, vertical tab, form feed, return.
SPACES = b" \t\n\x0b\x0c\r"
PART_BYTES = 1 << 18

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_STEP = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 64, size=(2, 256), dtype=np.uint64)
_tables: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``STEP ** i`` and its inverse modulo 2**64, for every ``i`` up to ``n``."""
    if len(_tables.get("up", ())) <= n:
        size = max(2 * PART_BYTES, n + 1)
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _tables[name] = np.cumprod(table, dtype=np.uint64)
    return _tables["up"], _tables["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``, the same wherever the span lies."""
    up, down = _powers(len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def byte_values(data: np.ndarray, which: int = 0) -> np.ndarray:
    """A random 64-bit value for each byte; ``which`` picks one of two independent tables."""
    return _BYTE_VALUES[which][data]


def filled(column: pa.Array) -> pa.Array:
    """The column with NULL read as an empty text."""
    return pc.fill_null(column, "") if column.null_count else column


def text_parts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for runs of rows of about ``PART_BYTES`` in all.

    Row ``first + i`` is ``bytes[offsets[i]:offsets[i + 1]]``.  A text longer
    than a part is a part of its own.
    """
    column = filled(column)
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type) else np.int32
    _, bounds, content = column.buffers()
    offsets = np.frombuffer(bounds, dtype=kind)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + PART_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _IS_SPACE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and where each row's words begin (one more at the end).

    ``breaks`` tells for each of the 256 bytes whether it separates words.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~breaks[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] |= inside[edges + 1]
    ends[edges - 1] |= inside[edges]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    if not len(sorted_values):
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1]])


def covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``n`` places lie in a window of ``length`` that begins at one of ``starts``."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, n), -1)
    return np.cumsum(steps[:-1]) > 0


def sliding(values: np.ndarray, width: int, least: bool) -> np.ndarray:
    """The least (or greatest) of every ``width`` consecutive values."""
    pick = np.minimum if least else np.maximum
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, values[-1], dtype=values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    from_left = pick.accumulate(blocks, axis=1).ravel()
    to_right = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(to_right[:n], from_left[width - 1:width - 1 + n])
