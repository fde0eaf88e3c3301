"""Code lengths of texts under a context-tree weighting model of their bytes.

Each byte is coded as eight binary decisions.  A decision has a node for every
context of up to ``DEPTH`` preceding bytes, and each node counts zeros and ones
over all training texts.  The Krichevsky-Trofimov estimates of the nodes along
a context are mixed by the weights that context-tree weighting gives to
stopping at each depth, so every depth speaks as far as the corpus supports it.

Counts travel once for each distinct context and byte, not for each place.
The trees under different pairs of last bytes do not meet until depth two, so
they are weighted in parallel, and only the top two levels are put together at
the driver.  Documents are then dealt into blocks; a block asks for the values
of its distinct contexts and words, and its texts are summed up from these.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milestone_billing.llm.arrays import (byte_values, mix, run_starts, span_hashes, text_parts,
                                          word_spans)
from milestone_billing.llm.store import stored, table

DEPTH = 5
#: Characters of text in a block of documents, roughly.
BLOCK_CHARACTERS = 40_000_000
#: The byte before and after each text; UTF-8 never has it.
MARK = 0xFF
PRIOR = 0.1
_COMPACT = 1 << 22

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def contexts(data: np.ndarray, offsets: np.ndarray, depth: int = DEPTH
             ) -> tuple[np.ndarray, np.ndarray]:
    """A key for each byte of each row, the end mark included, and where each row's begin.

    A key holds the preceding bytes, the last one first, and then the byte.
    """
    # Before each text stand marks enough for the first contexts, behind it one to end it.
    padded = np.full(len(data) + (len(offsets) - 1) * (depth + 1), MARK, dtype=np.uint64)
    of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.arange(len(data)) + (of + 1) * depth + of
    padded[at] = data
    begins = offsets + np.arange(len(offsets))
    place = np.arange(begins[-1]) + np.repeat((np.arange(len(offsets) - 1) + 1) * depth,
                                              np.diff(begins))
    keys = np.zeros(len(place), dtype=np.uint64)
    for back in range(1, depth + 1):
        keys = keys << np.uint64(8) | padded[place - back]
    return keys << np.uint64(8) | padded[place], begins


def keys_of(column: pa.Array, depth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray,
                                                            np.ndarray, np.ndarray]]:
    """``(first row, context keys, their begins, word hashes, their begins)`` of runs of rows."""
    for first, data, offsets in text_parts(column):
        lower = _LOWER[data]
        starts, ends, rows = word_spans(lower, offsets)
        words = span_hashes(byte_values(lower), starts, ends)
        yield first, *contexts(lower, offsets, depth), words, rows


class Counter:
    """Distinct keys with sums of their numbers, compacted as they grow."""

    def __init__(self) -> None:
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        starts = run_starts(keys)
        self._parts.append((keys[starts], np.diff(np.append(starts, len(keys)))))
        self._size += len(starts)
        if self._size > _COMPACT:
            self._parts = [self.total()]
            # What is distinct may fill more than the limit; it then has to double first.
            self._size = len(self._parts[0][0]) // 2

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if not self._parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys = np.concatenate([p[0] for p in self._parts])
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        return keys[order][starts], np.add.reduceat(
            np.concatenate([p[1] for p in self._parts])[order], starts)


def corpus_counts(texts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``(is_word, key, n)``: how often training texts have each key that any text has.

    ``texts`` has ``(trains, text)``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[tuple[bool, bool], Counter] = defaultdict(Counter)
        for batch in batches:
            trains = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
            for first, keys, begins, words, rows in keys_of(batch.column(1), depth):
                known = trains[first:first + len(rows) - 1]
                for is_word, own, at in ((False, keys, begins), (True, words, rows)):
                    used = np.repeat(known, np.diff(at))
                    counters[is_word, True].add(own[used])
                    if not is_word:
                        counters[is_word, False].add(own[~used])
        for (is_word, known), counter in counters.items():
            found, n = counter.total()
            for at in range(0, len(found), 100_000):
                part = found[at:at + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), is_word)), pa.array(part.view(np.int64)),
                     pa.array(n[at:at + 100_000] * known)], ["is_word", "key", "n"])

    return (texts.select("trains", "text").mapInArrow(run, "is_word boolean, key bigint, n bigint")
            .groupBy("is_word", "key").agg(F.sum("n").alias("n")))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    small = np.zeros(len(x))
    for i in range(8):
        small += np.log(x + i)
    x = x + 8
    return ((x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x ** 3)
            - small)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The natural logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi)
            - _log_gamma(zeros + ones + 1.0))


def _weighted(estimate: np.ndarray, below: np.ndarray) -> np.ndarray:
    return np.logaddexp(estimate, below) - np.log(2)


def _grouped(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return (keys[order][starts], *(np.add.reduceat(v[order], starts) if len(starts) else v
                                   for v in values))


class Level:
    """The nodes of one depth: sorted keys of context and decision, counts and probabilities.

    A decision is named by the bits that a byte has had before it, behind a
    leading one, so there are 255 for each context.
    """

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray,
                 below: np.ndarray | None) -> None:
        self.nodes, self.zeros, self.ones = nodes, zeros, ones
        estimate = log_estimate(zeros, ones)
        self.weighted = estimate if below is None else _weighted(estimate, below)
        #: How much the mix relies on this depth against all deeper ones.
        self.stop = np.exp(estimate - np.log(2) - self.weighted) if below is not None else None

    def above(self) -> tuple[np.ndarray, ...]:
        """Keys, counts and summed logarithms of the nodes one byte of context shorter."""
        parents = (self.nodes >> np.uint64(16)) << np.uint64(8) | self.nodes & np.uint64(255)
        return _grouped(parents, self.zeros, self.ones, self.weighted)

    def mixed(self, nodes: np.ndarray, bits: np.ndarray, deeper: np.ndarray) -> np.ndarray:
        """The probability of each bit, given that by all deeper contexts.

        Where no training text has the node it is NaN, and the next shorter
        context speaks for itself alone.
        """
        if not len(self.nodes):
            return np.full(len(nodes), np.nan)
        at = np.minimum(np.searchsorted(self.nodes, nodes), len(self.nodes) - 1)
        seen = self.nodes[at] == nodes
        zeros, ones = self.zeros[at], self.ones[at]
        own = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1.0)
        if self.stop is not None:
            stop = np.where(np.isnan(deeper), 1.0, self.stop[at])
            own = stop * own + (1 - stop) * np.nan_to_num(deeper)
        return np.where(seen, own, np.nan)


def levels(keys: np.ndarray, n: np.ndarray, depth: int, least: int) -> list[Level]:
    """The nodes from ``depth`` up to ``least``, deepest first, from counts of context keys."""
    keys, n = keys[n > 0], n[n > 0]
    byte, context = keys & np.uint64(255), keys >> np.uint64(8)
    nodes, zeros, ones = [], [], []
    for bit in range(8):
        nodes.append(context << np.uint64(8) | np.uint64(1 << bit) | byte >> np.uint64(8 - bit))
        is_one = byte >> np.uint64(7 - bit) & np.uint64(1) == 1
        zeros.append(np.where(is_one, 0, n))
        ones.append(np.where(is_one, n, 0))
    out = [Level(*_grouped(*map(np.concatenate, (nodes, zeros, ones))), None)]
    for _ in range(depth - least):
        out.append(Level(*out[-1].above()))
    return out


def log10_probability(keys: np.ndarray, tree: list[Level]) -> np.ndarray:
    """The logarithm of the probability of each key's byte after its context."""
    byte, out = keys & np.uint64(255), np.zeros(len(keys))
    for bit in range(8):
        node = np.uint64(1 << bit) | byte >> np.uint64(8 - bit)
        ones = byte >> np.uint64(7 - bit) & np.uint64(1) == 1
        mixed = np.full(len(keys), np.nan)
        for up, level in enumerate(tree):
            # The oldest bytes of a context stand last, just before the byte itself.
            context = keys >> np.uint64(8 * (up + 1))
            mixed = level.mixed(context << np.uint64(8) | node, ones, mixed)
        out += np.log10(np.where(np.isnan(mixed), 0.5, mixed))
    return out


def _all(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    held = [(b.column(0).to_numpy(zero_copy_only=False), b.column(1).to_numpy(zero_copy_only=False))
            for b in batches]
    if not held:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, n = (np.concatenate([h[i] for h in held]) for i in (0, 1))
    return keys.view(np.uint64), n


def byte_values_table(counts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``(key, value)``: the logarithm of the probability of each context key in ``counts``."""
    pair = F.shiftrightunsigned("key", 8 * (depth - 1))
    # All contexts with the same two last bytes meet in one task; 256 ** (depth - 1) at most.
    dealt = counts.where("not is_word").select("key", "n").repartition(pair)

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, zeros, ones, below = levels(*_all(batches), depth, 2)[-1].above()
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes.view(np.int64)), pa.array(zeros.astype(np.int64)),
             pa.array(ones.astype(np.int64)), pa.array(below.astype(float))],
            ["node", "zeros", "ones", "below"])

    # One row for each last byte and decision: 256 * 255 at most.
    rows = (dealt.mapInArrow(tops, "node bigint, zeros bigint, ones bigint, below double")
            .groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below")))
            .orderBy("node").toPandas())
    first = Level(rows["node"].to_numpy(np.int64).view(np.uint64),
                  *(rows[c].to_numpy(float) for c in ("zeros", "ones", "below")))
    top = [first, Level(*first.above())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = _all(batches)
        tree = levels(keys, n, depth, 2) + top
        for at in range(0, len(keys), 100_000):
            part = keys[at:at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.view(np.int64)), pa.array(log10_probability(part, tree))],
                ["key", "value"])

    return dealt.mapInArrow(run, "key bigint, value double")


class Lookup:
    """Values by key; most keys are found at once in a table with one place for each hash."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._shift = np.uint64(64 - max(8, (2 * len(keys)).bit_length()))
        self._keys = np.zeros(1 << int(64 - self._shift), dtype=np.uint64)
        self._values = np.zeros(len(self._keys))
        place = mix(keys) >> self._shift
        self._keys[place], self._values[place] = keys, values
        rest = np.flatnonzero(self._keys[place] != keys)
        rest = rest[np.argsort(keys[rest])]
        self._rest, self._rest_values = keys[rest], values[rest]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = mix(keys) >> self._shift
        out = self._values[place]
        rest = np.flatnonzero(self._keys[place] != keys)
        out[rest] = 0.0
        if len(self._rest):
            at = np.minimum(np.searchsorted(self._rest, keys[rest]), len(self._rest) - 1)
            found = self._rest[at] == keys[rest]
            out[rest[found]] = self._rest_values[at[found]]
        return out


def _row_sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return sums[begins[1:]] - sums[begins[:-1]]


def score_texts(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text",
                depth: int = DEPTH) -> DataFrame:
    """The code length of every text, under a model of the rows for which ``trains`` holds.

    Returns ``id_col``, ``trains``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``, both logarithms to base ten.  ``score`` is the
    probability of the text's bytes with A to Z in lower case and of its end;
    ``base_score`` that of its words and its end under their smoothed shares in
    the training texts.  A NULL text is an empty one, which has only its end.
    Repeated rows each count and are each scored.  Without training rows every
    bit has probability one half.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"),
                        F.coalesce(trains, F.lit(False)).alias("trains"),
                        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    counts = stored(corpus_counts(texts, depth), "counts")
    words = counts.where("is_word").agg(F.sum("n"), F.count("*")).first()
    size = texts.agg(F.sum(F.length("text")), F.sum(F.col("trains").cast("int"))).first()
    ends = size[1] or 0
    total, distinct = (words[0] or 0) + ends, words[1] + (ends > 0)
    below = total + PRIOR * (distinct + 1)
    values = (byte_values_table(counts, depth).select(F.lit(False).alias("is_word"), "key", "value")
              .unionByName(counts.where("is_word").select("is_word", "key",
                                                          F.col("n").cast("double").alias("value"))))

    blocks = -(-(size[0] or 1) // BLOCK_CHARACTERS)
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))

    def ask(block: pa.Table) -> pa.Table:
        counters = Counter(), Counter()
        for chunk in block.column("text").chunks:
            for _, keys, _, found, _ in keys_of(chunk, depth):
                counters[0].add(keys)
                counters[1].add(found)
        keys = [c.total()[0] for c in counters]
        return pa.table({"block": pa.array(np.full(sum(map(len, keys)),
                                                   block.column("block")[0].as_py(), np.int32)),
                         "is_word": np.repeat([False, True], [len(k) for k in keys]),
                         "key": np.concatenate(keys).view(np.int64)})

    def answer(known: pa.Table, block: pa.Table) -> pa.Table:
        is_word = known.column("is_word").to_numpy()
        keys, value = known.column("key").to_numpy().view(np.uint64), known.column("value").to_numpy()
        of_byte, of_word = (Lookup(keys[is_word == w], value[is_word == w]) for w in (False, True))
        out = np.zeros((4, block.num_rows))
        row = 0
        for chunk in block.column("text").chunks:
            for first, contexts_, begins, found, rows in keys_of(chunk, depth):
                at = slice(row + first, row + first + len(rows) - 1)
                seen = of_word(found)
                out[0, at] = np.diff(rows) + 1
                out[1, at] = _row_sums(seen > 0, rows) + (ends > 0)
                out[2, at] = (_row_sums(np.log10((seen + PRIOR) / below), rows)
                              + np.log10((ends + PRIOR) / below))
                out[3, at] = _row_sums(of_byte(contexts_), begins)
            row += len(chunk)
        return pa.table({"id": block.column("id"), "trains": block.column("trains"),
                         "n_tokens": out[0].astype(np.int64), "n_known": out[1].astype(np.int64),
                         "train_tokens": np.full(block.num_rows, total, dtype=np.int64),
                         "base_score": out[2], "score": out[3]})

    asked = dealt.groupBy("block").applyInArrow(ask, "block int, is_word boolean, key bigint")
    known = asked.join(values, ["is_word", "key"]).select("block", "is_word", "key", "value")
    kind = texts.schema["id"].dataType.simpleString()
    return known.groupBy("block").cogroup(dealt.groupBy("block")).applyInArrow(
        answer, f"id {kind}, trains boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                "base_score double, score double").withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, export_dir: str) -> DataFrame:
    """The score of every document under a model of nine tenths of them."""
    docs = table(spark, export_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0,
                          F.lit(False))
    return score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
