"""Hard negatives, fill-in-the-middle forms and token counts, against brute force on small tables."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from milestone_billing.llm import infilling, negatives, token_counts

VECTORS = "vec_id long, embedding array<float>, label int, slot string, rank string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)


def expected_negatives(rows, step, positives=5, negatives=10):
    """All scores of each anchor, sorted and searched."""
    sound = [(r.vec_id, r.label, [int(np.floor(256 * float(x))) for x in r.embedding])
             for r in rows if None not in (r.vec_id, r.label, r.embedding)
             and all(x is not None and np.isfinite(x) for x in r.embedding)]
    out = []
    for i, label, vector in {r[0]: r for r in sorted(sound, reverse=True)}.values():
        if i % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, own) for j, own, v in sound)
        for s, j, _ in [x for x in scored if x[2] == label and x[1] != i][:positives]:
            found = [x for x in scored if x[2] != label and 30 * s >= 100 * x[0] >= 90 * s]
            out += [(i, j, n + 1, k, -s, -t) for n, (t, k, _) in enumerate(found[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("block, held", [(8192, 1 << 21), (3, 20)])
def test_hard_negatives(spark, monkeypatch, block, held):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(negatives, "HELD_SCORES", held)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 6)) + 0.5
    vectors[100:200] = vectors[100]  # a third of the rows are copies, so their scores are equal
    rows = [(i, v.tolist(), int(rng.integers(3)), None, "x") for i, v in enumerate(vectors)]
    rows += [rows[5], rows[20], (301, None, 1, None, None), (302, [1.0, None], 1, None, None),
             (303, [float("nan")] * 6, 1, None, None), (304, [float("inf")] * 6, 2, None, None),
             (None, rows[0][1], 1, None, None), (305, rows[0][1], None, None, None),
             (306, [], 1, None, None), (307, [2.0, 1.0], 1, None, None)]
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    got = negatives.hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                           "negative_score"]
    expected = expected_negatives(table.collect(), 20)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 300
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).isEmpty()
    assert negatives.hard_negatives(table, F.lit(None).cast("boolean")).isEmpty()


def test_inner_products_are_exact():
    rng = np.random.default_rng(2)
    for size in (2 ** 8, 2 ** 20, 2 ** 29):
        a, b = rng.integers(-size, size, (2, 5, 16))
        assert (negatives.inner_products(a.astype(float), b.astype(float)).astype(np.int64)
                == a @ b.T).all()


DOCS = "doc_id long, text string, form string, n_tokens string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: NULL, empty, one line, open and blank lines, marks, other scripts, long ones."""
    texts = [None, "", "one", "a\nb\n", "\n\n\n", " \n x  y \n\tz", "has <P> in it\nand more\n", "é ü\n" * 40,
             "漢字 かな\r\n𝒳 한국어", "word " * 60_000, "a" * 50_000, "x<|endoftext|> y\n<|endoftext|>",
             "".join(f"line {i}\n" for i in range(20_000)), "<\n<S\n>\n"]
    rows = [(i, t, None, "x") for i, t in enumerate(texts * 3)]
    return spark.createDataFrame([*rows, rows[3], (None, "p\nq\nr", None, None),
                                  (None, None, None, None)], DOCS).repartition(3)


def cut_units(text, unit):
    if unit == "line":
        return re.findall(r"[^\n]*\n|[^\n]+", text)
    # A word ends where the next one begins; what stands before the first belongs to it.
    starts = [m.start() for m in re.finditer(r"(?<![^ \t-\r])[^ \t-\r]", text)][1:]
    return [text[a:b] for a, b in zip([0, *starts], [*starts, len(text)])] if text.strip() else []


@pytest.mark.parametrize("unit, percent", [("line", 100), ("line", 60), ("word", 100), ("character", 100)])
def test_fill_in_middle(docs, unit, percent):
    out = infilling.fill_in_middle(docs, unit, percent).withColumn("again", infilling.restored())
    rows = out.collect()
    assert len(rows) == docs.count() and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = r.text or ""
        units = list(text) if unit == "character" else cut_units(text, unit)
        digest = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        assert r.n_units == len(units) and r.again == text
        if not text or h[2] % 100 >= percent or re.search("<[PSM]>", text):
            assert (r.form, r.infilling, r.prefix_chars) == ("plain", text, None)
            continue
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle = "".join(units[:a]), "".join(units[a:b])
        suffix = text[len(prefix + middle):]
        made = {"spm": f"<S>{suffix}<P>{prefix}<M>{middle}", "psm": f"<P>{prefix}<S>{suffix}<M>{middle}"}
        assert r.form == ("spm" if h[3] % 100 < 50 else "psm") and r.infilling == made[r.form]
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
    assert infilling.fill_in_middle(docs.limit(0)).isEmpty()


def test_ranks_of_a_wavelet_matrix():
    values = np.random.default_rng(3).integers(0, 8, 500)
    matrix = infilling.WaveletMatrix(values, 3)
    for value in range(8):
        expected = np.concatenate([[0], np.cumsum(values == value)])
        assert (matrix.rank(value, np.arange(501)) == expected).all()


def test_token_counts(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    counted = token_counts.count_tokens(docs, TOKENIZER)
    assert counted.columns == ["doc_id", "text", "form", "n_bytes", "n_tokens"]
    rows = counted.collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = r.text or ""
        assert r.n_bytes == len(text.encode())
        assert r.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert token_counts.count_tokens(docs.limit(0), TOKENIZER).isEmpty()


def test_token_counts_of_random_characters(monkeypatch):
    # Few known words, so that they are forgotten and merged again.
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 50)
    tokenizer, merges = Tokenizer.from_file(TOKENIZER), token_counts.Merges(TOKENIZER)
    draw = random.Random(4)
    ranges = [(32, 127), (32, 127), (9, 14), (0, 0x600), (0x2000, 0x3100), (0x10000, 0x20000)]
    for _ in range(1500):
        text = "".join(chr(draw.randrange(*draw.choice(ranges))) for _ in range(draw.randrange(80)))
        assert merges.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), text
