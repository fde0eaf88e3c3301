"""Word passages that already stand in an earlier document.

Recurring passages are confirmed by their hashes first.  The texts around one
anchor are then compiled into Aho-Corasick automata, shard by shard, and
streamed through them; the automata tell for every window of words the least
document that has it.  Words are turned into single characters before, so a
pattern has as many steps as words.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milestone_billing.llm.repeats import (Windows, covered_units, keyed, repeated_windows, runs_of,
                                           units, with_spans)
from milestone_billing.llm.store import table

PASSAGE_WORDS, ANCHOR_WORDS = 50, 20
#: Windows in the stretches that one automaton serves.
SHARD_WINDOWS = 20_000
#: Stretches around one anchor that a single automaton may have to hold.
GROUP_STRETCHES = 2500


def _owners(width: int):
    def resolve(block: pa.Table) -> pa.Table:
        """The least id for every window of the stretches, which come in order of their ids."""
        symbols: dict[bytes, str] = {}
        texts = ["".join([symbols.setdefault(w, chr(len(symbols) + 1)) for w in content.split()])
                 for content in block.column("content").to_pylist()]
        ids = block.column("id").to_pylist()
        order = sorted(range(len(ids)), key=ids.__getitem__)
        first: dict[int, int] = {}
        automaton = ahocorasick.Automaton()
        for i in order:
            for k in range(len(texts[i]) - width + 1):
                window = texts[i][k:k + width]
                least = first.setdefault(hash(window), i)
                if least != i:  # it recurs, and the first document that has it owns it
                    automaton.add_word(window, least)
        if len(automaton):
            automaton.make_automaton()
        stretch, place, owner = [], [], []
        for i in order:
            own = [i] * (len(texts[i]) - width + 1)
            for end, least in automaton.iter(texts[i]) if len(automaton) else ():
                own[end - width + 1] = least
            stretch += [i] * len(own)
            place += range(len(own))
            owner += own
        of, k, who = map(np.array, (stretch, place, owner))
        starts, ends = runs_of(of, k, who)
        rows = pa.array(of[starts])
        return pa.table({"anchor": block.column("anchor").take(rows),
                         "hash": block.column("hash").take(rows),
                         "start": k[starts].astype(np.int32), "end": (k[ends] + 1).astype(np.int32),
                         "owner": block.column("id").take(pa.array(who[starts]))})
    return resolve


def earlier_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     width: int = PASSAGE_WORDS) -> DataFrame:
    """Every row without the words that already stand in a row with a smaller id.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the words left,
    joined by one space.  A word goes if it lies in a window of ``width`` words
    that also starts in a row with a smaller id; all windows are judged on the
    texts as given.  A NULL text has no words.  Rows with a NULL id are kept
    whole and take nothing from others; rows with equal ids do not affect each
    other, and repeated rows get equal results.
    """
    texts = keyed(docs, id_col, text_col)
    windows = Windows(width, min(ANCHOR_WORDS, width), True)
    spans = repeated_windows(texts.where(F.col("id").isNotNull()), windows, _owners(width),
                             SHARD_WINDOWS, GROUP_STRETCHES).where(F.col("owner") < F.col("id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in units(batch.column(1), True):
                gone = covered_units(batch.column(2), found, width)
                content, rows = found.data.tobytes(), len(found.rows) - 1
                kept = []
                for a, b in zip(found.rows, found.rows[1:]):
                    stay = np.flatnonzero(~gone[a:b]) + a
                    kept.append(b" ".join([content[x:y] for x, y in zip(
                        found.starts[stay].tolist(), found.ends[stay].tolist())]))
                removed = np.concatenate([[0], np.cumsum(gone)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(found.first, rows),
                     pa.array(np.diff(found.rows).astype(np.int64)),
                     pa.array(np.diff(removed[found.rows]).astype(np.int64)),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    [id_col, "n_words", "n_removed", "kept"])

    kind = texts.schema["id"].dataType.simpleString()
    return with_spans(texts, spans).mapInArrow(
        run, f"`{id_col}` {kind}, n_words bigint, n_removed bigint, kept string")


def documents_without_earlier_passages(spark: SparkSession, export_dir: str) -> DataFrame:
    """How many words of each document stand in earlier ones, and a digest of the others."""
    kept = earlier_passages(table(spark, export_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
