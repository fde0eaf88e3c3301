"""Quality of documents: how far a text lies from what its language usually looks like.

Each language gets a reference from the corpus itself: the shares of the kinds
of characters and of its most common words, over all documents.  A document is
compared with the reference of its language by the Jensen-Shannon distance of
both histograms.  Short texts differ from any reference by chance, so each
comparison needs a least length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milestone_billing.llm.arrays import (byte_values, covered, mix, run_starts, span_hashes,
                                          text_parts, word_spans)
from milestone_billing.llm.store import stored, table

COMMON_WORDS = 50
#: A language has a reference of its own from so many documents on, however large the others are.
LEAST_DOCUMENTS = 20
#: Texts of other languages, or of none, are compared with so many of the most common languages.
COMMON_LANGUAGES = 10
#: A comparison of ``n`` characters or words allows a distance of the first figure plus the
#: second over the root of ``n``, for chance, and needs an ``n`` of the third at least.
CLASS_LIMIT = (0.17, 1.6, 300)
WORD_LIMIT = (0.24, 1.4, 40)
LEAST_WORDS, REPEAT_PERCENT, REPEAT_WINDOW = 20, 30, 8

#: Kinds of characters; what no kind names, among them all letters beyond ASCII, is the last one.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
           " \t\n\v\f\r", ".,;:!?'\"-()", "#*$%&|<>", "@/\\_+=[]{}^~`"]
SYMBOLS = CLASSES.index("#*$%&|<>")
_CLASS = np.full(256, len(CLASSES), dtype=np.uint8)
for _i, _members in enumerate(CLASSES):
    _CLASS[list(_members.encode())] = _i
_LEADS = np.array([b & 0xC0 != 0x80 for b in range(256)])  # one for each code point

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sums(marks: np.ndarray) -> np.ndarray:
    """How many of the first ``i`` marks are set, for every ``i``."""
    return np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])


def _repeats(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Each hash's number among the equal ones of its row, and how many there are."""
    keys = mix(hashes + mix(rows.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    sizes = np.diff(np.append(starts, len(keys)))
    out = np.empty((2, len(keys)), dtype=np.int64)
    out[0, order] = np.arange(len(keys)) - np.repeat(starts, sizes)
    out[1, order] = np.repeat(sizes, sizes)
    return out


class Part:
    """Counts over a run of rows whose texts lie in one buffer."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets
        self.values = byte_values(data)
        self.starts, self.ends, self.rows = word_spans(data, offsets)
        self.words = span_hashes(self.values, self.starts, self.ends)
        self.row_of_word = np.repeat(np.arange(len(offsets) - 1), np.diff(self.rows))

    def classes(self) -> np.ndarray:
        """Characters of each kind in each row."""
        kinds = np.where(_LEADS[self.data], _CLASS[self.data], 255)
        return np.stack([np.diff(_sums(kinds == k)[self.offsets])
                         for k in range(len(CLASSES) + 1)], axis=1)

    def word_chars(self) -> np.ndarray:
        """Code points in the words of each row."""
        leads = _sums(_LEADS[self.data])
        return np.diff(np.concatenate([[0], np.cumsum(leads[self.ends] - leads[self.starts])])
                       [self.rows])

    def repeated_lines(self) -> np.ndarray:
        """Lines of each row that hold a word and equal an earlier one."""
        breaks = np.flatnonzero(self.data == 10)
        # A line starts at each row's start and after each line feed; it ends before the next.
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([breaks, self.offsets[1:]]), kind="stable")
        first = np.searchsorted(self.starts, starts)
        full = np.flatnonzero((starts < ends) & (np.append(self.starts, len(self.data))[first]
                                                 < ends))
        row = np.searchsorted(self.offsets, starts[full], side="right") - 1
        again = _repeats(span_hashes(self.values, starts[full], ends[full]), row)[0] > 0
        return np.bincount(row[again], minlength=len(self.offsets) - 1)

    def repeated_words(self, width: int = REPEAT_WINDOW) -> np.ndarray:
        """Words of each row in windows of ``width`` words that occur twice or more in it."""
        n = len(self.words)
        at = np.arange(max(n - width + 1, 0))
        at = at[self.row_of_word[at] == self.row_of_word[at + width - 1]] if len(at) else at
        if not len(at):
            return np.zeros(len(self.offsets) - 1, dtype=np.int64)
        often = _repeats(span_hashes(self.words, at, at + width), self.row_of_word[at])[1] > 1
        return np.diff(_sums(covered(n, at[often], width))[self.rows])


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance (0 to 1) of each row of counts from its row of reference."""
    def bits(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return np.sum(p * np.log2(np.where(p > 0, p, 1) / np.where(p > 0, q, 1)), axis=1)

    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / np.maximum(reference.sum(axis=1, keepdims=True), 1e-300)
    middle = (p + q) / 2
    return np.sqrt(np.clip((bits(p, middle) + bits(q, middle)) / 2, 0, 1))


def allowed(limit: tuple[float, float, int], n: np.ndarray) -> np.ndarray:
    """The greatest distance that a text of length ``n`` may have."""
    return limit[0] + limit[1] / np.sqrt(np.maximum(n, 1))


def language_references(docs: DataFrame, lang_col: str = "lang", text_col: str = "text"
                        ) -> DataFrame:
    """``(lang, docs, classes, words, word_shares)`` of every language with enough documents.

    The row with a NULL ``lang`` is the reference over all documents.

    ``words`` are the hashes of the most common words, in ascending order, and
    ``word_shares`` their shares of all words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode(null_encoding="encode")
            lang = langs.indices.to_numpy(zero_copy_only=False)
            words, of, classes = [], [], np.zeros((len(langs.dictionary), len(CLASSES) + 1), int)
            for first, data, offsets in text_parts(batch.column(1)):
                part = Part(data, offsets)
                np.add.at(classes, lang[first:first + len(offsets) - 1], part.classes())
                words.append(part.words)
                of.append(lang[first + part.row_of_word])
            for i in range(len(langs.dictionary)):
                found, n = np.unique(np.concatenate([w[o == i] for w, o in zip(words, of)]),
                                     return_counts=True)
                keys = np.concatenate([np.arange(len(CLASSES) + 2), found.view(np.int64)])
                docs_and_classes = [int((lang == i).sum()), *classes[i]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs.dictionary[i].as_py()] * len(keys), pa.string()),
                     pa.array(np.arange(len(keys)) >= len(CLASSES) + 2), pa.array(keys),
                     pa.array(np.concatenate([docs_and_classes, n]))],
                    ["lang", "is_word", "key", "n"])

    texts = docs.select(
        F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{text_col}`"))
    # Stored, as each use would count the words of all texts again.
    found = stored(texts.mapInArrow(run, "lang string, is_word boolean, key bigint, n bigint")
                   .groupBy("lang", "is_word", "key").agg(F.sum("n").alias("n")), "word_counts")
    counts = (found.where("lang IS NOT NULL")
              .unionByName(found.groupBy("is_word", "key").agg(F.sum("n").alias("n"))
                           .withColumn("lang", F.lit(None).cast("string"))))
    by_count = Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "key")
    # All other counts but the common words are few for a language; the total of words is summed.
    ranked = counts.withColumn("rank", F.row_number().over(by_count)).where(
        f"rank <= {max(COMMON_WORDS, len(CLASSES) + 2)}")
    totals = counts.where("is_word").groupBy("lang").agg(F.sum("n").alias("total")
                                                          ).withColumnRenamed("lang", "of")
    pairs = F.array_sort(F.collect_list(F.when(F.col("is_word") & (F.col("rank") <= COMMON_WORDS),
                                               F.struct("key", "n"))))
    others = F.array_sort(F.collect_list(F.when(~F.col("is_word"), F.struct("key", "n"))))
    grouped = ranked.groupBy("lang").agg(pairs.alias("pairs"), others.alias("others"))
    langs = grouped.join(totals, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "lang", F.col("others")[0]["n"].alias("docs"),
        F.transform(F.slice("others", 2, len(CLASSES) + 1), lambda x: x["n"].cast("double"))
        .alias("classes"), F.transform("pairs", lambda x: x["key"]).alias("words"),
        F.transform("pairs", lambda x: x["n"] / F.col("total")).alias("word_shares"))
    return langs.where(F.col("lang").isNull() | (F.col("docs") >= LEAST_DOCUMENTS))


def rate(docs: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text"
         ) -> DataFrame:
    """Counts, distances and verdict of every row.

    Columns: ``id_col``, the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, then ``base_failed`` (too few words
    or too many repeated ones), ``kept``, ``class_distance`` and
    ``word_distance``.  The distances are NULL for texts below the least
    length, which are judged by the counts alone.  Where the language is NULL
    or has too few documents, they are the least ones from the common languages
    and from all documents together.  A NULL text is an empty one, and repeated
    rows are each rated.
    """
    # About a kilobyte for each language.
    rows = sorted(language_references(docs, lang_col, text_col).collect(),
                  key=lambda r: (r["lang"] is not None, -r["docs"], r["lang"]))
    references = {r["lang"]: (np.array(r["classes"]), np.array(r["words"], dtype=np.int64),
                              np.append(r["word_shares"], max(0.0, 1 - sum(r["word_shares"]))))
                  for r in rows}
    common = [*references.values()][:COMMON_LANGUAGES + 1]  # the one over all documents is first

    def compare(part: Part, classes: np.ndarray, langs: list[str | None]) -> np.ndarray:
        out = np.full((2, len(langs)), np.nan)
        n_chars, n_words = classes.sum(axis=1), np.diff(part.rows)
        hashes = part.words.view(np.int64)
        langs = [x if x in references else None for x in langs]
        for lang in {*langs}:
            rows = np.flatnonzero(np.array([x == lang for x in langs]))
            long = rows[n_chars[rows] >= CLASS_LIMIT[2]]
            wordy = rows[n_words[rows] >= WORD_LIMIT[2]]
            for known_classes, words, shares in common if lang is None else [references[lang]]:
                out[0, long] = np.fmin(out[0, long], distance(classes[long], known_classes[None, :]))
                if not len(wordy):
                    continue
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                kind = np.where(words[at] == hashes, at, len(words))
                counts = np.bincount(part.row_of_word * len(shares) + kind,
                                     minlength=len(langs) * len(shares)).reshape(len(langs), -1)
                out[1, wordy] = np.fmin(out[1, wordy], distance(counts[wordy], shares[None, :]))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for first, data, offsets in text_parts(batch.column(2)):
                part, n = Part(data, offsets), len(offsets) - 1
                classes = part.classes()
                n_words, repeated = np.diff(part.rows), part.repeated_words()
                far = compare(part, classes, langs[first:first + n])
                failed = (n_words < LEAST_WORDS) | (100 * repeated > REPEAT_PERCENT * n_words)
                strange = far[0] > allowed(CLASS_LIMIT, classes.sum(axis=1))
                strange |= far[1] > allowed(WORD_LIMIT, n_words)
                kept = ~failed & ~strange
                counts = [n_words, part.word_chars(), classes[:, SYMBOLS], part.repeated_lines(),
                          repeated]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), *(pa.array(c.astype(np.int64)) for c in counts),
                     pa.array(failed), pa.array(kept),
                     *(pa.array(d, from_pandas=True) for d in far)],
                    [id_col, *COUNTS, "base_failed", "kept", "class_distance", "word_distance"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS)
              + ", base_failed boolean, kept boolean, class_distance double, word_distance double")
    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{lang_col}`").cast("string"),
                       F.col(f"`{text_col}`")).mapInArrow(run, schema)


def document_quality(spark: SparkSession, export_dir: str) -> DataFrame:
    """The quality of every document, against the usual mix of its language."""
    return rate(table(spark, export_dir, "documents"))
