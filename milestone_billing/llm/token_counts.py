"""Number of tokens of each text under a byte-level BPE vocabulary.

How many tokens a text has follows from its merges alone: every merge turns
two neighbouring symbols into one, so the count is the number of bytes less
the number of merges.  The symbols of a word form a linked list and its
adjacent pairs a heap by rank.  The pair of lowest rank is popped and joined,
and the new neighbours' pairs enter the heap, until it is empty.  No token id
is ever made.  A word of n bytes takes O(n log n) steps, so a run of a million
letters without a blank is as harmless as prose.

Words repeat, so each task remembers the counts of those it has met.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from milestone_billing.llm.arrays import filled
from milestone_billing.llm.store import table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: A task remembers so many words at a time, none longer than so many characters.
KNOWN_WORDS, KNOWN_CHARACTERS = 300_000, 40

#: How byte-level vocabularies split a text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters outside these ranges may be letters in one version of Unicode and not in another.
#: Texts that hold any are split by the tokenizer's own tables.
UNSETTLED = regex.compile(
    r"[^\u0000-\u0557\u0590-\u088e\u0900-\u0c5b\u0d00-\u1fff"
    r"\u2000-\u208e\u20a0-\u2bff\u3000-\u33ff\u4e00-\u9fff"
    r"\uac00-\ud7a3\uff00-\uffef\U0001f000-\U0001faff]")


class Merges(dict):
    """Token counts by word; a word that is not known yet is merged when asked for."""

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, added = content["model"], content["added_tokens"]
        if model["type"] != "BPE" or (content["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("not a byte-level BPE vocabulary")
        if any(t[rule] for t in added for rule in ("single_word", "lstrip", "rstrip")):
            raise ValueError("special tokens that depend on the text around them")
        # The file writes a byte as a printable character: printable Latin-1 as itself, the others,
        # in order, as the characters from U+0100 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        ids = model["vocab"]
        self.symbols = [ids[chr(b if b in printable else 256 + others.index(b))] for b in range(256)]
        # A pair is left id * size + right id; the two lists are by rank.
        self.size = len(ids) + 1
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.ranks = {ids[a] * self.size + ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [ids[a + b] for a, b in pairs]
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        special = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def merged(self, word: bytes) -> int:
        """How many symbols of ``word`` are left when no pair can be merged."""
        size, ranks, n = self.size, self.ranks, len(word)
        symbols = [self.symbols[b] for b in word]
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # An entry is rank * n + place, so equal ranks are merged from left to right.
        heap = [ranks[pair] * n + i for i, pair in enumerate(
            a * size + b for a, b in zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        left = n
        while heap:
            rank, i = divmod(heappop(heap), n)
            j = after[i]
            # The pair may have gone since it entered the heap.
            if j == n or symbols[i] < 0 or ranks.get(symbols[i] * size + symbols[j]) != rank:
                continue
            symbols[i], symbols[j] = self.joined[rank], -1
            left -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                pair = ranks.get(symbols[i] * size + symbols[k])
                if pair is not None:
                    heappush(heap, pair * n + i)
            h = before[i]
            if h >= 0:
                pair = ranks.get(symbols[h] * size + symbols[i])
                if pair is not None:
                    heappush(heap, pair * n + h)
        return left

    def __missing__(self, word: str) -> int:
        count = self.merged(word.encode())
        if len(word) <= KNOWN_CHARACTERS:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = count
        return count

    def words(self, text: str) -> Iterable[str]:
        if UNSETTLED.search(text):
            return [text[a:b] for _, (a, b) in self.split(text)]
        return WORDS.findall(text)

    def count(self, text: str) -> int:
        """The number of tokens of ``text``, in which a special token's string counts one."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self[word] for part in parts for word in self.words(part))


@lru_cache(maxsize=1)
def merges_of(path: str) -> Merges:
    """The merges of a vocabulary file, read once by each Python worker."""
    return Merges(path)


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is a byte-level BPE file of the ``tokenizers`` library, and
    the count is that of its ``encode`` without added special tokens.  NULL
    and empty texts have no bytes and no tokens.  Repeated rows are counted
    each, other columns may be NULL, and an empty table stays empty.  Columns
    of ``docs`` named like the two results are replaced.
    """
    place = docs.columns.index(text_col)
    kept = [i for i, c in enumerate(docs.columns) if c not in ("n_bytes", "n_tokens")]
    schema = T.StructType([*(docs.schema[i] for i in kept), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = merges_of(tokenizer)
        for batch in batches:
            texts = filled(batch.column(place))
            counts = [merges.count(text.as_py()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pc.binary_length(texts).cast(pa.int64()),
                 pa.array(counts, pa.int64())], schema.names)

    return docs.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than 512 tokens."""
    counted = count_tokens(table(spark, export_dir, "documents").select("doc_id", "text"),
                           os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
