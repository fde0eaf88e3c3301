"""Relation text decoding on odd values: escapes, spacing, overflow and malformed arrays."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from milestone_billing.functions.decode import relation_is_valid, relation_parts

# Raw relation texts as the ERP exports them, each with its decoded (id, name) and validity.
CASES = [
    ('[12, "Alpha"]', (12, "Alpha"), True),
    ('[ 12 ,  "Alpha" ]', (12, "Alpha"), True),
    ('[-3, "Neg"]', (-3, "Neg"), True),
    ('[5, "Say \\"hi\\""]', (5, 'Say "hi"'), True),
    ('[6, "caf\\u00e9"]', (6, "café"), True),
    ('[7, ""]', (7, ""), True),
    ('[9223372036854775807, "max"]', (9223372036854775807, "max"), True),
    ('[9223372036854775808, "over"]', None, False),
    ('[1.5, "x"]', None, False),
    ('["1", "x"]', None, False),
    ('[1, "x", 2]', None, False),
    ('[1, x]', None, False),
    ("garbage", None, False),
    ("false", None, True),
    (None, None, False),
]


def test_relation_parts_and_validity(spark):
    schema = T.StructType([T.StructField("pos", T.IntegerType()),
                           T.StructField("raw", T.StringType())])
    df = spark.createDataFrame([(i, raw) for i, (raw, _, _) in enumerate(CASES)], schema)
    rows = (df.select("pos", relation_parts("raw").alias("rel"),
                      relation_is_valid("raw").alias("ok"))
            .orderBy("pos").collect())
    got = [(None if r.rel is None else (r.rel.id, r.rel.name), r.ok) for r in rows]
    assert got == [(parts, ok) for _, parts, ok in CASES]


def test_relation_validity_agrees_with_parts(spark):
    df = spark.createDataFrame([(raw,) for raw, _, _ in CASES], "raw string")
    bad = df.where(F.col("raw").isNotNull() & (F.col("raw") != "false")
                   & (relation_parts("raw").isNotNull() != relation_is_valid("raw")))
    assert bad.count() == 0
