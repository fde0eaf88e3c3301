"""Fill-in-the-middle documents: a text is cut twice and its middle moves to the end.

A model trained on such documents learns to fill a gap from what stands on both
sides.  Cuts fall between whole units: lines, words or characters.

The bytes of many texts lie in one buffer, and each byte has a class that tells
whether a character, a word or a line begins there.  A wavelet matrix over the
classes answers how many bytes of a class lie before any place.  The number of
units before a place is the sum of such ranks over the classes in which that
unit begins, and a cut after ``k`` units is found by bisection on it.  The same
ranks give the lengths of the parts in characters.  All texts of a buffer are
cut at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milestone_billing.llm.arrays import SPACES, text_parts
from milestone_billing.llm.store import table

#: What begins at a byte; a class is the sum of those that do.
CHARACTER, WORD, LINE = 1, 2, 4
UNITS = {"character": CHARACTER, "word": WORD, "line": LINE}
LEVELS = 3
#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
RESULTS = ("n_units", "form", "prefix_chars", "middle_chars", "infilling")


class WaveletMatrix:
    """Ranks of small numbers in a sequence: one bit of each per level, the highest first.

    Every level holds the sequence in a stable order by the bits above, and
    how many ones lie before each of its places.
    """

    def __init__(self, values: np.ndarray, levels: int) -> None:
        self.ones, self.zeros = [], []
        for level in reversed(range(levels)):
            bit = (values >> level & 1).astype(bool)
            ones = np.zeros(len(values) + 1, dtype=np.int32 if len(values) < 1 << 31 else np.int64)
            np.cumsum(bit, out=ones[1:])
            self.ones.append(ones)
            self.zeros.append(len(values) - int(ones[-1]))
            values = np.concatenate([values[~bit], values[bit]])

    def rank(self, value: int, places: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each of ``places``."""
        start, end = 0, places
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            if value >> (len(self.ones) - 1 - level) & 1:
                start, end = zeros + ones[start], zeros + ones[end]
            else:
                start, end = start - ones[start], end - ones[end]
        return (end - start).astype(np.int64)


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of each byte of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    space = np.isin(data, np.frombuffer(SPACES, dtype=np.uint8))
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    after_space, after_line = first.copy(), first
    after_space[1:] |= space
    after_line[1:] |= data == ord("\n")
    character = (data & 0xC0) != 0x80
    return (CHARACTER * character + WORD * (after_space[:-1] & ~space)
            + LINE * after_line[:-1]).astype(np.uint8)


class Boundaries:
    """Where the units of texts begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.matrix = WaveletMatrix(byte_classes(data, offsets), LEVELS)

    def before(self, unit: int, places: np.ndarray) -> np.ndarray:
        """How many units begin before each place: a sum of ranks over classes."""
        return sum(self.matrix.rank(c, places) for c in range(1 << LEVELS) if c & unit)

    def after_units(self, unit: int, starts: np.ndarray, ends: np.ndarray, number: np.ndarray
                    ) -> np.ndarray:
        """Where the first ``number`` units of each text end, by bisection on the counts.

        That is the last place before which no more units begin.  Nothing is
        taken for 0 units, not even white space before the first word.
        """
        wanted = self.before(unit, starts) + number
        low, high = starts.copy(), ends.copy()
        while np.any(low < high):
            middle = (low + high + 1) // 2
            fits = self.before(unit, middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return np.where(number > 0, low, starts)


def draws(id_col: str, seed: int, number: int) -> list[Column]:
    """Unsigned 32-bit numbers that depend on nothing but the seed and a row's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"),
                                                           F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(number)]


def fill_in_middle(docs: DataFrame, unit: str = "line", percent: int = 100, suffix_first: int = 50,
                   seed: int = 7, marks: tuple[str, str, str] = MARKS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its text in fill-in-the-middle form, ``infilling``.

    ``percent`` of the texts are cut; of these, ``suffix_first`` percent take
    the form ``spm`` (suffix, prefix, middle) and the others ``psm``.  The rest
    stay as they are, in the form ``plain``, and so do empty texts and those
    that hold one of the ``marks``.  ``n_units`` counts the units of any text;
    ``prefix_chars`` and ``middle_chars`` are NULL for plain ones.

    The cuts depend on the seed and the row's id alone, so repeated rows are
    cut alike, and rows with a NULL id as if it were empty text.  A NULL text
    is an empty one.  An empty table stays empty.  Columns of ``docs`` named
    like a result are replaced.
    """
    place = docs.columns.index(text_col)
    kept = [i for i, c in enumerate(docs.columns) if c not in RESULTS]
    first, second, chosen, order = draws(id_col, seed, 4)
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    plain = (text == "") | (chosen % 100 >= percent)
    for mark in marks:
        plain = plain | F.contains(text, F.lit(mark))
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select(*(F.col(f"`{c}`") for c in docs.columns), form.alias("chosen form"),
                       first.alias("first draw"), second.alias("second draw"))
    schema = T.StructType([*(docs.schema[i] for i in kept), *(
        T.StructField(c, T.StringType() if c in ("form", "infilling") else T.LongType())
        for c in RESULTS)])
    before_prefix, before_suffix, before_middle = (mark.encode() for mark in marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms, one, two = batch.columns[-3:]
            one, two = one.to_numpy(), two.to_numpy()
            for row, data, offsets in text_parts(batch.column(place)):
                found = Boundaries(data, offsets)
                starts, ends = offsets[:-1], offsets[1:]
                some = slice(row, row + len(starts))
                units = np.diff(found.before(UNITS[unit], offsets))
                cuts = np.sort([one[some] % (units + 1), two[some] % (units + 1)], axis=0)
                a, b = (found.after_units(UNITS[unit], starts, ends, cut) for cut in cuts)
                places = found.before(CHARACTER, np.stack([starts, a, b]))
                own, content, out = forms[some.start:some.stop].to_pylist(), data.tobytes(), []
                for kind, start, i, j, end in zip(own, starts, a, b, ends):
                    prefix, middle, suffix = content[start:i], content[i:j], content[j:end]
                    if kind == "plain":
                        out.append(content[start:end])
                    elif kind == "psm":
                        out.append(b"".join([before_prefix, prefix, before_suffix, suffix,
                                             before_middle, middle]))
                    else:
                        out.append(b"".join([before_suffix, suffix, before_prefix, prefix,
                                             before_middle, middle]))
                uncut = np.array([kind == "plain" for kind in own])
                lengths = [pa.array(n, pa.int64(), mask=uncut) for n in np.diff(places, axis=0)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(row, len(own)) for i in kept),
                     pa.array(units, pa.int64()), pa.array(own, pa.string()), *lengths,
                     pa.array(out, pa.binary()).cast(pa.string())], schema.names)

    return rows.mapInArrow(run, schema)


def restored(infilling: str = "infilling", form: str = "form",
             marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that a fill-in-the-middle form was made from."""
    parts = F.split(F.col(infilling), "|".join(re.escape(mark) for mark in marks), -1)
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.col(infilling)))


def infilling_documents(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each document's cuts between lines, with checksums of its new form and of the text in it."""
    docs = table(spark, export_dir, "documents").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("infilling", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"))
