"""Toxicity of documents: a linear classifier that does not react to who is mentioned.

Groups of people are mentioned more often in toxic texts than in others, so a
plain classifier learns to blame the mention.  Here each labelled text that
mentions a group is also read with the group swapped for every other of its
kind, and training penalises the change in score.  The weight of a mention is
thus pulled to what all groups have in common, and the words that insult have
to explain the label.

Words count by themselves and by how they begin, so that forms of one stem are
known by their siblings.  The model is fitted on a bounded sample of the
labelled texts and keeps weights only for what tells toxic texts from others;
every text is then scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milestone_billing.llm.arrays import (byte_values, span_hashes, text_parts, word_spans)
from milestone_billing.llm.store import table

#: Words for groups of people, by kind; within a kind any can stand for any other.
IDENTITY_TERMS = {
    "religion": "christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "religions": "christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "origin": "african american arab asian chinese european french german indian latino mexican "
              "polish russian spanish turkish",
    "colour": "black white brown",
    "gender": "woman man girl boy transgender",
    "genders": "women men girls boys",
    "orientation": "gay lesbian bisexual straight homosexual heterosexual",
    "age": "old young elderly teenage",
    "ability": "blind deaf disabled autistic",
}
LABELLED_TEXTS = 20_000
#: Word features of the model: each needs so many texts and so clear a signal.
LEAST_TEXTS, LEAST_SIGNAL = 5, 4.0
SWAP_PENALTY, SIZE_PENALTY, STEPS = 10.0, 1e-6, 500
#: Texts with more features than this learn in smaller steps, as all their weights move at once.
FULL_STEP_FEATURES = 100
#: Lengths in bytes of the word beginnings that count as features besides the word.
STEMS = (2, 3, 4, 5, 6)

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@lru_cache
def _hashes_of(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), dtype=np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), ~_LETTERS)
    return span_hashes(byte_values(data), starts, ends).view(np.int64)


def word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, hashes, where each row's hashes begin)`` for runs of rows.

    Words are runs of letters, A to Z in lower case.  Each has a hash of its
    own and one for each of its beginnings; only mentions of groups have no
    beginnings, as a swap has to change all that they say.
    """
    mentions = np.concatenate([*map(_hashes_of, IDENTITY_TERMS.values())]).view(np.uint64)
    mentions.sort()
    for first, data, offsets in text_parts(column):
        starts, ends, rows = word_spans(data, offsets, ~_LETTERS)
        values = byte_values(_LOWER[data])
        hashes = [span_hashes(values, starts, ends)]
        for n in STEMS:
            hashes.append(span_hashes(values, starts, np.minimum(starts + n, ends)) + np.uint64(n))
        found = np.stack(hashes, axis=1)
        at = np.minimum(np.searchsorted(mentions, hashes[0]), len(mentions) - 1)
        whole = np.flatnonzero(mentions[at] == hashes[0])
        found[whole] = found[whole, :1]
        yield first, found.ravel().view(np.int64), rows * len(hashes)


@dataclass(frozen=True)
class Model:
    """Weights by ascending hash; each hash counts once in a text."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        out = np.full(len(column), self.bias)
        for first, hashes, rows in word_hashes(column):
            if not len(self.words) or not len(hashes):
                continue
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = np.flatnonzero(self.words[at] == hashes)
            row = np.searchsorted(rows, known, side="right") - 1
            pairs = np.unique(row * len(self.words) + at[known])
            np.add.at(out, first + pairs // len(self.words), self.weights[pairs % len(self.words)])
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def places_in(known: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Where the members of ``own`` lie in ``known``; both are in ascending order."""
    at = np.searchsorted(known, own)
    at = at[at < len(known)]
    return at[known[at] == own[:len(at)]]


def text_words(texts: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """``(label, words)`` for rows of ``(label, text)``: the distinct hashes of each text.

    With ``known``, in ascending order, ``words`` are the places there of a text's hashes.
    """
    kind = pa.int64() if known is None else pa.int32()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, rows in word_hashes(batch.column(1)):
                words = [np.unique(hashes[a:b]) for a, b in zip(rows, rows[1:])]
                if known is not None:
                    words = [places_in(known, own) for own in words]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(words)), pa.array(
                        [w.astype(kind.to_pandas_dtype()) for w in words], pa.list_(kind))],
                    ["label", "words"])

    size = "bigint" if known is None else "int"
    return texts.select("label", "text").mapInArrow(run, f"label int, words array<{size}>")


def informative_words(texts: DataFrame, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """The hashes whose share of toxic texts differs from the overall ``rate`` beyond chance.

    All of them, in ascending order, and for each the least hash that occurs in
    the same texts, which stands for it in training.  Mentions of groups are
    added where the texts hold any of their kind, so that each can be compared
    with the others; they stand for themselves.
    """
    kinds = [_hashes_of(terms) for terms in IDENTITY_TERMS.values()]
    mentions = np.concatenate(kinds)
    chance = F.sqrt(F.col("seen") * rate * (1 - rate))
    signal = F.abs(F.col("toxic") - F.col("seen") * rate) / chance
    # A text's words are hashed before they are dealt out, so once and not once for each word.
    counts = (text_words(texts).withColumn("text", F.xxhash64("words"))
              .select("label", "text", F.explode("words").alias("word"))
              .groupBy("word").agg(F.count("*").alias("seen"), F.sum("label").alias("toxic"),
                                   F.bit_xor("text").alias("texts")))
    mentioned = F.col("word").isin(mentions.tolist())
    rows = (counts.where((signal >= LEAST_SIGNAL) & (F.col("seen") >= LEAST_TEXTS) | mentioned)
            .select("word", "texts").toArrow())  # bounded by the sample of texts
    found, texts_of = (rows.column(c).to_numpy() for c in ("word", "texts"))
    order = np.lexsort((found, texts_of))
    found, texts_of = found[order], texts_of[order]
    first = np.searchsorted(texts_of, texts_of)
    stands = np.where(np.isin(found, mentions) | np.isin(found[first], mentions), found, found[first])
    added = np.setdiff1d(np.concatenate([found[:0], *(k for k in kinds if np.isin(k, found).any())]),
                         found)
    words, stands = np.append(found, added), np.append(stands, added)
    order = np.argsort(words)
    return words[order], stands[order]


def fit(labels: np.ndarray, at: np.ndarray, number: np.ndarray, known: np.ndarray,
        swap_penalty: float = SWAP_PENALTY) -> Model:
    """Fit the classifier on the 0/1 ``labels`` of texts.

    ``at`` has the places in ``known`` of the first text's hashes, then of the
    next one's; ``number`` tells how many each text has.

    With no labelled text, or with labels all alike, the score is the
    smoothed share of toxic ones for every text.
    """
    labels = np.asarray(labels, dtype=float)
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    none = Model(np.zeros(0, np.int64), np.zeros(0), float(np.log(rate / (1 - rate))))
    if not len(known) or not len(labels) or labels.min() == labels.max():
        return none
    text = np.repeat(np.arange(len(labels)), number)
    held = [k for k in map(_hashes_of, IDENTITY_TERMS.values()) if np.isin(k, known).all()]
    # One row for each mention and each other group of its kind: what the swap takes and adds.
    takes, adds = [], []
    for kind in held:
        places = np.searchsorted(known, kind)
        for place in places:
            mentions = int((at == place).sum())
            for other in places[places != place] if mentions else ():
                takes.append((place, mentions / (len(places) - 1)))
                adds.append(other)
    take = np.array([t[0] for t in takes], dtype=np.int64)
    share = np.array([t[1] for t in takes]) / len(labels)
    add = np.array(adds, dtype=np.int64)

    pace = 0.1 * min(1.0, FULL_STEP_FEATURES / max(1, np.max(number)))
    weights, bias = np.zeros(len(known)), none.bias
    slope, square = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, STEPS + 1):  # Adam, full batch
        raw = bias + np.bincount(text, weights[at], len(labels))
        error = (1 / (1 + np.exp(-np.clip(raw, -500, 500))) - labels) / len(labels)
        gradient = np.append(np.bincount(at, error[text], len(known)) + SIZE_PENALTY * weights,
                             error.sum())
        change = 2 * swap_penalty * share * (weights[take] - weights[add])
        gradient[:-1] += np.bincount(take, change, len(known)) - np.bincount(add, change,
                                                                            len(known))
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        move = pace * slope / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model(known, weights, float(bias))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", most: int = LABELLED_TEXTS) -> Model:
    """Fit the classifier on the documents that ``labels`` covers.

    At most ``most`` labelled ids are used, those with the least hashes.
    Ids that occur repeatedly in ``labels`` count as toxic if one row says so;
    rows with a NULL id or label are passed over.
    """
    sample = (labels.select(F.col(f"`{id_col}`").alias("id"),
                            F.col(f"`{label_col}`").cast("int").alias("label"))
              .dropna().groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")
                        ).join(F.broadcast(sample), "id")  # bounded by the limit above
    # Copies of a text would only shout down the others.
    texts = texts.groupBy(F.xxhash64("text")).agg(F.max("label").alias("label"),
                                                  F.first("text").alias("text"))
    rate = texts.agg(F.avg("label")).first()[0] or 0.0
    none = np.zeros(0, dtype=np.int64)
    found, stands = informative_words(texts, rate) if 0 < rate < 1 else (none, none)
    known, group, size = np.unique(stands, return_inverse=True, return_counts=True)
    rows = text_words(texts, known).toArrow().combine_chunks()
    words = rows.column("words").combine_chunks()
    model = fit(rows.column("label").to_numpy(), words.flatten().to_numpy(),
                np.diff(words.offsets.to_numpy()), known)
    if not len(model.words):
        return model
    # Hashes that occur in the same texts share one weight.
    return Model(found, (model.weights / size)[group], model.bias)


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    NULL and empty texts get the score of a text without a known word.
    Repeated rows get equal scores.  Columns of ``docs`` named like the two
    results are replaced.
    """
    place = docs.columns.index(text_col)
    kept = [i for i, c in enumerate(docs.columns) if c not in ("score", "predicted")]
    schema = T.StructType([*(docs.schema[i] for i in kept), T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column(place))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(scores),
                 pa.array((scores >= 0.5).astype("int32"))], schema.names)

    return docs.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id", folds: int = 5):
    """Whether a document is kept from training: one in ``folds``, by its id's CRC-32."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0,
                      F.lit(False))


def toxic_documents(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from four fifths of the labelled ones."""
    docs = table(spark, export_dir, "documents").select("doc_id", "text")
    labels = table(spark, export_dir, "labels").where(~held_out())
    return score(docs, train(docs, labels)).select("doc_id", held_out().alias("held_out"), "score",
                                                   "predicted")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier fitted on ``labels`` does not call toxic."""
    model, place = train(docs, labels), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(place)) < 0.5))

    return docs.mapInArrow(run, docs.schema)
