"""Suggestions, double invoices, the roll-forward, compaction and references, with hand-made cases."""

import datetime as dt
import random
from decimal import Decimal
from oracle import diff
from pyspark.sql import functions as F
from milestone_billing.jobs.history import backlog_as_known_at
from milestone_billing.operators.similar import nearest_names, rarest_cut
from milestone_billing.schemas import RAW_SCHEMAS


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def _nearest(names, candidates, most):
    normal = lambda s: " ".join(s.lower().split())
    out = []
    for name in set(names):
        found = min(((_distance(normal(name), normal(c)), c) for c in candidates), default=(99, ""))
        if found[0] <= most:
            out.append((name, found[1], found[0]))
    return sorted(out)


def test_nearest_names_against_all_pairs(spark):
    draw = random.Random(1)
    words = ["".join(draw.choice("abcé𝒳 ") for _ in range(draw.randrange(14))) for _ in range(300)]
    names, candidates = words[:150] + ["", "a", " A  b "], words[150:] + ["B", "ab", "A  b"]
    for most in (0, 1, 3):
        got = nearest_names(spark.createDataFrame([(n,) for n in names], "n string"),
                            spark.createDataFrame([(c,) for c in candidates], "c string"), most)
        expected = _nearest(names, candidates, most)
        assert sorted(map(tuple, got.collect())) == expected and expected


def test_common_words_bring_few_names_together(spark):
    draw = random.Random(2)
    names = [f"Integration of accounts - Transport company {draw.randrange(10 ** 8):08d}" for _ in range(2000)]
    known = rarest_cut(spark.createDataFrame([(n.lower(), n) for n in {*names}],
                                             "candidate string, suggestion string"), 3)
    cuts = known.select(F.left("candidate", "head").alias("head"), F.right("candidate", "tail").alias("tail"))
    assert max(cuts.groupBy(c).count().agg(F.max("count")).first()[0] for c in cuts.columns) < 10
    typed = [n[:5] + n[6:-1] + "x" for n in names[:50]]
    got = nearest_names(spark.createDataFrame([(n,) for n in typed], "n string"),
                        spark.createDataFrame([(n,) for n in names], "c string"), 3)
    assert sorted(map(tuple, got.collect())) == _nearest(typed, names, 3)


def _line(i, day, move, amount=-10.0, currency='[1, "ARS"]', sale=5, written=1):
    # Invoice lines made up for the tests; ``day`` counts from the end of January 2024.
    date = dt.date(2024, 1, 25) + dt.timedelta(days=day)
    return (i, [sale, 8], f'[{move}, "F{move}"]', str(date), currency, amount, dt.datetime(2024, 1, written))


def _write(spark, folder, table, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
