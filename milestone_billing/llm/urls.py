"""Allow and block rules for hosts and paths, as a sort-merge range join.

A host is turned round, ``blog.example.net`` to ``net.example.blog.``, so that
a host and all its subdomains form one interval of the sorted keys.  Urls and
rules are sorted together; a sweep over them keeps a stack of the rules whose
intervals are open, which nest, and judges each url by the stack alone.

The sorted keys are cut into blocks at a sample of the urls' keys.  Equal
hosts are ordered by a hash of the url, so a host with a large share of all
urls spreads over many blocks.  A rule goes to each block that its interval
meets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milestone_billing.llm.store import table

#: Rules of the query below: host, path and verdict.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
RULES_SCHEMA = "host string, path string, verdict string"
SAMPLES_PER_BLOCK = 16


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each with a dot behind it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _block_of(bounds: list[str]):
    edges = np.array(bounds, dtype=object)

    @F.pandas_udf("int")
    def block(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.to_numpy(dtype=object), side="right")
                         .astype("int32"))

    return block


def _sweep(default: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, stack = None, []  # of (key, [(path, rule, verdict)])
        for batch in batches:
            keep, rules, verdicts = [], [], []
            columns = (batch.column(name).to_pylist()
                       for name in ("block", "key", "is_url", "path", "rule", "verdict"))
            for i, (at, key, is_url, path, rule, verdict) in enumerate(zip(*columns)):
                if at != block:
                    block, stack = at, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not is_url:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, []))
                    stack[-1][1].append((path, rule, verdict))
                    continue
                fits = [(len(r), len(k), r, v) for k, own in stack for p, r, v in own
                        if path.startswith(p)]
                # The longest rule wins; of equally long ones that with the longer host, and of
                # two verdicts on one rule the one that blocks.
                best = max(fits, default=(0, 0, None, default))
                keep.append(i)
                rules.append(best[2])
                verdicts.append(best[3])
            urls = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [urls.column("row"), urls.column("host"), urls.column("path"),
                 pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                ["row", "host", "path", "rule", "verdict"])
    return run


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """Every row of ``urls`` with its host, path, the rule that decides, and the verdict.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains where the url's path starts with
    the rule's; the longest one decides.  Urls that no rule fits get
    ``default`` and a NULL rule, and so do NULL urls and those without
    ``://``, whose host and path are empty.  Rules without a host, path or
    verdict are passed over.  Repeated rows each get their own result.
    Columns of ``urls`` named like one of the results are replaced.
    """
    spark = urls.sparkSession
    results = ["host", "path", "rule", "verdict"]
    kept = [F.col(f"`{c}`") for c in urls.columns if c not in results]
    host = url_host(F.col(f"`{url}`"))
    rows = urls.select(F.struct(*kept).alias("row"), host.alias("host"),
                       url_path(F.col(f"`{url}`")).alias("path"), host_key(host).alias("key"),
                       F.xxhash64(F.col(f"`{url}`")).alias("salt"))
    place = F.concat("key", F.lit("\0"), F.lpad(F.hex("salt"), 16, "0"))
    # The keys with the least hashes are an even sample, the same one in every run.
    blocks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted(r[0] for r in rows.select(place.alias("place"), F.xxhash64("key", "salt")
                                              .alias("h")).orderBy("h", "place")
                    .limit(blocks * SAMPLES_PER_BLOCK).select("place").collect())
    block_of = _block_of(sample[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK])

    text = T.StringType()
    own = rows.select(block_of(place).alias("block"), "key", F.lit(True).alias("is_url"), "path",
                      F.lit(None).cast(text).alias("rule"),
                      F.lit(None).cast(text).alias("verdict"), "host", "row")
    rule_key = host_key(lower_ascii(F.col("host")))
    known = rules.where((F.col("host") != "") & F.col("path").isNotNull()
                        & F.col("verdict").isNotNull())
    # "/" follows "." in byte order, so it ends the interval of keys that begin with the host's.
    spread = (known.withColumn("key", rule_key)
              .withColumn("first", block_of("key"))
              .withColumn("last", block_of(F.concat(F.expr("left(key, length(key) - 1)"),
                                                    F.lit("/"))))
              .select(F.explode(F.sequence("first", "last")).alias("block"), "key",
                      F.lit(False).alias("is_url"), "path",
                      F.concat("host", "path").alias("rule"), "verdict",
                      F.lit(None).cast(text).alias("host"),
                      F.lit(None).cast(own.schema["row"].dataType).alias("row")))
    schema = T.StructType([own.schema["row"], *[T.StructField(c, text) for c in results]])
    return (own.unionByName(spread).repartition("block")
            .sortWithinPartitions("block", "key", "is_url")
            .mapInArrow(_sweep(default), schema).select("row.*", *results))


def page_verdicts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each page's host and path, the rule that decides on it, and whether it may be used."""
    pages = table(spark, export_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(RULES, RULES_SCHEMA)
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict", "url")
