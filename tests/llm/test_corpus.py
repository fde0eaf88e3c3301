"""The corpus operators on small texts, against brute force, with odd rows among them."""

import re
import tracemalloc
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from milestone_billing.llm import (leaks, packing, passages, quality, repeats, scoring, simhash,
                                   substrings, surrogates, toxicity, urls)

DOCS = "doc_id long, text string, lang string, source string, score string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeio"), 1 + rng.integers(6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, shared passages, NULL, empty, repeated rows, long ones."""
    shared, base, long = prose(1, 70), prose(2, 150), prose(3, 20_000)
    texts = [base, base, base + " end", f"{prose(4, 30)} {shared} {prose(5, 30)}",
             f"{prose(6, 9)}\n{shared}\t{prose(7, 40)}", "", None, "one", "aa " * 300, long,
             f"{prose(8, 5)} {long}", " \n\t", "é ü" * 200, f"{shared} {base}"]
    rows = [(i, t, "en", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[3], (None, base, None, None, None),
                                  (None, None, None, None, None)], DOCS)


@pytest.mark.parametrize("group_stretches", [5000, 1])
def test_earlier_passages(docs, monkeypatch, group_stretches):
    monkeypatch.setattr(passages, "GROUP_STRETCHES", group_stretches)
    rows = [(r.doc_id, words(r.text)) for r in docs.collect()]
    first = {}
    for i, w in rows:
        for k in range(len(w) - 49) if i is not None else ():
            key = tuple(w[k:k + 50])
            first[key] = min(first.get(key, i), i)
    expected = []
    for i, w in rows:
        gone = set()
        for k in range(len(w) - 49) if i is not None else ():
            if first[tuple(w[k:k + 50])] < i:
                gone.update(range(k, k + 50))
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = [tuple(r) for r in passages.earlier_passages(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("group_stretches", [5000, 1])
def test_repeated_strings(docs, monkeypatch, group_stretches):
    monkeypatch.setattr(substrings, "repeated_windows", partial(
        repeats.repeated_windows, group_stretches=group_stretches))
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    count = Counter(t[k:k + 400] for _, t in rows for k in range(len(t) - 399))
    expected = []
    for i, text in rows:
        gone = np.zeros(len(text) + 1, dtype=int)
        for k in range(len(text) - 399):
            if count[text[k:k + 400]] > 1:
                gone[k] += 1
                gone[k + 400] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int(np.sum(np.diff(np.r_[0, gone.astype(int)]) == 1))
        expected.append((i, len(text), int(gone.sum()), runs, kept))
    got = [(*r[:4], bytes(r[4])) for r in substrings.without_repeated_strings(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_merged_transforms_group_equal_strings():
    data = np.random.default_rng(1).integers(0, 2, 3000).astype(np.uint64)
    strings = np.arange(len(data) - 12)
    shards = [substrings.Transform(data, s, 12) for s in np.array_split(strings, 3)]
    shard, interval = substrings.merge(shards)
    starts = np.cumsum([0, *(len(s.order) for s in shards)])
    place = np.empty(len(strings), dtype=int)
    for i, one in enumerate(shards):
        place[shard == i] = starts[i] + one.order
    by_interval = Counter(zip(interval, (tuple(data[p:p + 12]) for p in place)))
    assert len(by_interval) == len({k[0] for k in by_interval}) == len({k[1] for k in by_interval})


def test_repeated_strings_take_memory_by_string_and_not_by_byte():
    # Made-up stretches of one string each, 8 MB in all; the last is like the first.
    data = np.random.default_rng(9).integers(0, 256, (20_000, 400), dtype=np.uint8)
    data[-1] = data[0]
    number = np.arange(len(data))
    block = pa.table({"anchor": number // 2, "hash": number, "id": number,
                      "copies": np.ones(len(data), dtype=np.int64),
                      "n": np.ones(len(data), dtype=np.int32),
                      "content": pa.array([row.tobytes() for row in data], pa.binary())})
    tracemalloc.start()
    try:
        found = substrings._repeats(400)(block)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.select(["hash", "start", "end"]).to_pylist() == [
        {"hash": 0, "start": 0, "end": 1}, {"hash": 19_999, "start": 0, "end": 1}]
    assert peak < 50e6


def test_near_duplicates(docs):
    rows = docs.where("doc_id is not null").select("doc_id", "text").collect()
    prints = {r.doc_id: simhash.fingerprint(r.text or "") for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(sorted(prints), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_close_fingerprints_are_linked(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-2 ** 63, 2 ** 63 - 1, 200)
    near = base ^ (np.int64(1) << rng.integers(0, 63, 200)) ^ (np.int64(1) << rng.integers(0, 63, 200))
    values = sorted({*base.tolist(), *near.tolist()})
    expected = {(a, b) for a, b in combinations(values, 2) if ((a ^ b) % 2 ** 64).bit_count() <= 2}
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert {(r.src, r.dst) for r in found.collect()} == expected and len(expected) >= 190


def test_leaks(spark):
    item = prose(9, 30)
    rows = [(1, f"{prose(10, 2000)} {item.upper()} {prose(11, 900)}"), (2, prose(12, 500)), (3, None),
            (4, " ".join(words(item)[:15])), (5, ""), (5, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (None, item), (8, "too short"), (9, None)],
                                  "item_id int, text string")
    got = {(r.doc_id, len(r.leaks)) for r in leaks.find_items(docs, items).collect()}
    assert got == {(1, 2), (2, 0), (3, 0), (4, 0), (5, 0), (5, 2)}
    assert leaks.find_items(docs, items.limit(0)).where("size(leaks) > 0").isEmpty()


def test_surrogates_keep_entities_apart():
    made = surrogates.Surrogates(b"key")
    numbers = {f"{i:02d}" for i in range(100)}
    assert {made.same_format(n, "id") for n in numbers} == numbers
    assert all(made.same_format(n, "id") != n for n in numbers)
    # Made-up personal data.
    text = ("Anna Schmidt (anna.s@mail.example.com, +1 (017) 555-7713) wrote to Mr Miller; "
            "Schmidt pays with 4111 1111 1111 1111 from 10.1.2.3. Иван Петров: 017-555-7713")
    found = surrogates.entities(text)
    kinds = Counter(kind for *_, kind in found)
    assert kinds == {"first name": 2, "surname": 4, "email": 1, "phone": 2, "card": 1, "address": 1}
    new = [made.of(kind, text[a:b]) for a, b, kind in found]
    assert all(text[a:b] != n for (a, b, _), n in zip(found, new))
    assert new[1] == next(n for (a, b, _), n in list(zip(found, new))[2:] if text[a:b] == "Schmidt")
    assert surrogates.check_digit(next(n for (*_, k), n in zip(found, new) if k == "card"))


@pytest.mark.parametrize("text, names", [  # made-up people
    ("Dr. Kevin Miller came.\nThe rest left.", "Kevin Miller"),
    ("Prof. Dr. Kayode Tunde Adeyemi's House", "Kayode Tunde Adeyemi"),
    ("with Anna Müller-Schmidt, then Schmidt", "Anna Müller-Schmidt Schmidt"),
    ("Mr O'Brien and Mr McDonald", "O'Brien McDonald"),
    ("Anna Maria Schmidt or Ursula von der Heide", "Anna Maria Schmidt Ursula Heide"),
    ("Mr J. Miller, Mr Thomas", "Miller Thomas"),
    ("Kevin Miller met Brenda d'Angelo", "Kevin Miller Brenda d'Angelo"),
    ("Hello, my name is Kayode Adeyemi.", "Kayode Adeyemi"),
    ("Kayode Adeyemi <k.adeyemi@mail.example.com>", "Kayode Adeyemi"),
    ("from KEVIN MILLER, to Mr Thomas Okoye; OKOYE agreed", "KEVIN MILLER Thomas Okoye OKOYE"),
    ("Dr. İlker Yıldız, then Mr İnönü", "İlker Yıldız İnönü"),
    ("Florence Museum, Victoria Station and Santiago Airport", ""),
    ("TERMS OF GRACE PERIOD AND MARK UP RULES", ""),
    ("The Apache License and the GNU General Public License of New York", ""),
])
def test_whole_names_are_replaced(text, names):
    made = surrogates.Surrogates(b"key")
    found = [(text[a:b], kind) for a, b, kind in surrogates.entities(text) if kind != "email"]
    assert [word for word, _ in found] == names.split()
    assert all(made.of(kind, word) != word for word, kind in found)


@pytest.mark.parametrize("text, kind, form", [  # made-up numbers
    ("030 12345678", "phone", r"0\d\d \d{8}"), ("06 12 34 56 78", "phone", r"0\d( \d\d){4}"),
    ("(0171) 1234567", "phone", r"\(0\d{3}\) \d{7}"), ("020 7946 0958", "phone", r"0\d\d \d{4} \d{4}"),
    ("2001:db8::8a2e:370:7334", "address", r"2001:db8:[0-9a-f:]+"),
    ("2001:0db8:0000:0000:0000:8a2e:0370:7334", "address", r"2001:db8:[0-9a-f:]+"),
    ("DE89 3704 0044 0532 0130 00", "account", r"DE\d\d( \d{4}){4} \d\d"),
    ("GB82WEST12345698765432", "account", r"GB\d\d[A-Z]{4}\d{14}"),
    ("DE11 3704 0044 0532 0130 00", "account", r"DE\d\d( \d{4}){4} \d\d"),
])
def test_formats_stay(text, kind, form):
    assert surrogates.entities(f"to {text}, now") == [(3, 3 + len(text), kind)]
    new = surrogates.Surrogates(b"key").of(kind, text)
    assert re.fullmatch(form, new) and new != text

    def remainder(account):  # 1 if the check digits are right
        compact = account.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97

    if kind == "account":
        assert (remainder(new) == 1) == (remainder(text) == 1)


@pytest.mark.parametrize("text", ["05-12-2023 10:30:45", "on 01 02 2024 at 08:15", "std::vector", "0.12 34 56",
                                  "pages 007 and 0815", "ab::cd"])
def test_other_numbers_are_left_alone(text):
    assert surrogates.entities(text) == []


def test_usual_surnames_move_within_their_list():
    made = surrogates.Surrogates(b"key")
    assert {made.of("surname", n) for n in surrogates.SURNAMES} == {*surrogates.SURNAMES}
    assert made.of("surname", "SCHMIDT") == made.of("surname", "Schmidt").upper() != "SCHMIDT"


def test_a_dotted_capital_is_replaced_like_other_letters():
    made = surrogates.Surrogates(b"key")
    # A made-up name and address.
    assert made.of("surname", "İnönü").lower() == made.of("surname", "inönü")
    name, mail = made.of("surname", "İnönü"), made.of("email", "İnönü@example.com")
    assert "İ" not in name + mail and len(name) == 5 and mail.endswith("@example.com")


def test_surrogate_table(docs):
    out = surrogates.replace_personal_data(docs, "key")
    assert out.columns == [*docs.columns, "n_replaced"]
    assert sorted(out.drop("n_replaced").collect(), key=repr) == sorted(docs.collect(), key=repr)


def test_packing(docs):
    import os
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path).collect()
    lengths = Counter()
    for r in docs.collect():
        lengths[r.doc_id] += len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1
    got = Counter()
    for r in rows:
        got[r.doc_id] += r.length
    assert got == lengths
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048 and len(ends) == -(-sum(lengths.values()) // 2048)


def test_local_search_saves_sequences():
    rng = np.random.default_rng(3)
    saved = 0
    for _ in range(300):
        lengths = rng.integers(2, 11, 24).tolist()
        packed = packing.pack(lengths, 20)
        assert sorted(i for s in packed for i in s) == list(range(24))
        assert all(sum(lengths[i] for i in s) <= 20 for s in packed)
        saved += len(packing.best_fit(lengths, 20)) - len(packed)
    assert saved > 0


def test_toxicity_ignores_mentions(spark):
    # Made-up texts: an insult marks the toxic ones, which also mention one group more often.
    rows = [(i, f"{prose(i, 20)} {'idiot' if i % 2 else 'friend'} "
                f"{'muslim' if i % 2 or i % 10 == 0 else 'christian' if i % 4 else ''}", i % 2)
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    held_out = ["what an idiot", "the muslim baker", "the christian baker", "", None]
    scores = model.scores(pa.array(held_out))
    assert scores[0] >= 0.5 > max(scores[1:]) and abs(scores[1] - scores[2]) < 0.05
    empty = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").limit(0))
    assert len(toxicity.score(docs, empty).collect()) == 200


def test_toxicity_learns_rare_insults_beside_near_copies(spark):
    # Made-up texts and insults: half are near copies of one long text, each insult is in a few.
    long = [a + b + c for a in "bcdfgklmnp" for b in "aeiou" for c in "bdfgklmnprstvw"]
    insults = [f"{a}{b}rk" for a in "jqxz" for b in "aeiou"]
    rows = [(i, " ".join(w for k, w in enumerate(long) if (k * 7 + i) % 97), 0) if i % 2 else
            (i, f"{prose(i, 20)} {insults[i // 8 % 20] if i % 8 == 0 else ''}", int(i % 8 == 0))
            for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    plain = prose(5000, 20)
    scores = model.scores(pa.array([*(f"{plain} {w}" for w in insults), plain, rows[1][1]]))
    assert min(scores[:-2]) >= 0.5 > max(scores[-2:])


def test_scores_are_probabilities(docs, spark):
    out = scoring.score_texts(docs, F.col("doc_id") % 2 == 0).collect()
    assert len(out) == docs.count() and all(r.score < 0 and r.base_score < 0 for r in out)
    # All bytes after one context share a probability of one.
    keys = np.arange(256, dtype=np.uint64) | np.uint64(0x6162) << np.uint64(8)
    tree = scoring.levels(keys[[97, 98, 98]], np.array([3, 1, 1]), 2, 0)
    assert abs((10 ** scoring.log10_probability(keys, tree)).sum() - 1) < 1e-9


def test_quality(docs):
    rated = {r.doc_id: r for r in quality.rate(docs).collect()}
    assert rated[6].n_words == 0 and rated[6].base_failed and not rated[7].kept
    assert rated[8].n_repeat_words == 300 and rated[8].base_failed and rated[0].kept


def test_quality_of_texts_without_a_known_language(spark):
    # Made-up texts, and junk that repeats nothing.
    junk = " ".join(f"#{i}$%&*|<>{i * 7}" for i in range(60))
    rows = [(i, prose(i, 150), "en") for i in range(60)]
    rows += [(60, junk, None), (61, junk + " #", "xx"), (62, prose(62, 150), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality.rate(docs).collect()}
    assert not kept[60] and not kept[61] and kept[62] and kept[0]


def test_urls(spark):
    pages = spark.createDataFrame([
        (1, "https://Blog.Example.net/en/a?x"), (2, "http://example.net/de"), (3, None), (4, "nowhere"),
        (5, "http://badexample.net"), (6, "http://a.org/fr/x"), (6, "http://a.org/fr/x"),
        (7, "ftp://example.com/de/#x")], "page_id int, url string")
    got = [(r.page_id, r.rule, r.verdict) for r in urls.judge_urls(
        pages, spark.createDataFrame(urls.RULES, urls.RULES_SCHEMA)).collect()]
    assert sorted(got) == [(1, "example.net/en/", "allow"), (2, "net/", "block"), (3, None, "allow"),
                           (4, None, "allow"), (5, None, "allow"), (6, "org/fr/", "allow"),
                           (6, "org/fr/", "allow"), (7, "example.com/de/", "block")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for out in (passages.earlier_passages(none), substrings.without_repeated_strings(none),
                simhash.near_duplicate_groups(none), simhash.without_near_duplicates(none),
                surrogates.replace_personal_data(none, "k"), quality.rate(none),
                scoring.score_texts(none, F.lit(True))):
        assert out.count() == 0
