"""The most similar name by edit distance, through an index of how names begin and end.

Of two names within some edits of each other, either the beginnings or the ends
differ by no more than half of the edits, wherever a name is cut.  Two such parts
become equal when so many characters are left out of each.  Every candidate is cut
where both of its parts are as rare as can be, so that words which many names have in
common bring hardly any names together.  Those that meet are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milestone_billing.functions.decode import UNICODE_WHITESPACE, strip_unicode

#: Characters that a part can have.  Where these lie further apart, a cut misses more of the middle.
SIZES = (*range(11), *range(12, 20, 2), *range(20, 72, 4), 72, 86, 103)


def normal_name(c: str | Column) -> Column:
    """Lower case, without outer white space, and with one blank for each inner run of it."""
    return F.regexp_replace(F.lower(strip_unicode(c)), f"[{UNICODE_WHITESPACE}]+", " ")


def nearest_names(names: DataFrame, candidates: DataFrame, most: int) -> DataFrame:
    """``(name, suggestion, edits)`` for each of ``names`` with a candidate within ``most`` edits.

    Both tables have one column.  Normal forms are compared, and an edit
    inserts, deletes or replaces a character.  Of equally near candidates the
    first in code point order is taken.
    """
    known = (candidates.toDF("suggestion").groupBy(normal_name("suggestion").alias("candidate"))
             .agg(F.min("suggestion").alias("suggestion")))
    asked = names.toDF("name").distinct().withColumn("wanted", normal_name("name"))
    half = most // 2
    least = 2 * half + 1  # a part this long keeps most of its characters
    cut = rarest_cut(known, least)
    held = cut.select("candidate", "suggestion", F.explode(F.array(
        part("candidate", "head", "head"), part(F.reverse("candidate"), "tail", "tail"))).alias("p"))
    size, sizes = F.length("wanted"), F.array(*map(F.lit, SIZES))
    # Shorter parts are those of short candidates, which only short names can be near to.
    sought = (asked.select("wanted").distinct()
              .select("wanted", F.explode(F.filter(sizes, lambda n: (n <= size + half) & (
                  (n >= least) | (size < 2 * least + most)))).alias("size"))
              .select("wanted", "size", F.explode(F.sequence("size", F.col("size") + half)).alias("n"))
              .select("wanted", F.explode(F.array(
                  part("wanted", "size", "head", "n"),
                  part(F.reverse("wanted"), "size", "tail", "n"))).alias("p")))
    edits = F.levenshtein("wanted", "candidate", most)
    # Both sides are far larger than Spark expects of such short names, too large to be sent whole.
    best = (shortened(sought, half).hint("merge").join(shortened(held, half), "key")
            .select("wanted", "suggestion", edits.alias("edits")).where("edits >= 0")
            .groupBy("wanted").agg(F.min(F.struct("edits", "suggestion")).alias("best")))
    return asked.join(best, "wanted").select("name", "best.suggestion", "best.edits")


def part(text: str | Column, size: str, end: str, taken: str | None = None) -> Column:
    """The first ``taken`` (or ``size``) characters of a text, as a part of ``size`` at one ``end``."""
    text = F.col(text) if isinstance(text, str) else text
    return F.struct(F.lit(end).alias("end"), F.col(size).alias("size"),
                    F.substring(text, F.lit(1), F.col(taken or size)).alias("text"))


def rarest_cut(known: DataFrame, least: int) -> DataFrame:
    """``known`` with the sizes of ``head`` and ``tail`` whose more frequent one is the rarest.

    Both have ``least`` characters or more, or half of a candidate that is too short for that.
    """
    size, sizes = F.length("candidate"), F.array(*map(F.lit, SIZES))
    largest = lambda most: F.array_max(F.filter(sizes, lambda n: n <= most))
    heads = F.when(size < 2 * least, F.array(largest(F.floor(size / 2)))).otherwise(
        F.filter(sizes, lambda n: (n >= least) & (n <= size - least)))
    cuts = (spread(known, "suggestion").select("candidate", "suggestion", F.explode(heads).alias("head"))
            .withColumn("tail", largest(size - F.col("head")))
            .withColumns({"h": F.xxhash64(part("candidate", "head", "head")),
                          "t": F.xxhash64(part(F.reverse("candidate"), "tail", "tail"))}))
    seen = cuts.select(F.explode(F.array("h", "t")).alias("key")).groupBy("key").count()
    return (cuts.hint("merge").join(seen.toDF("h", "heads"), "h")
            .hint("merge").join(seen.toDF("t", "tails"), "t")
            .groupBy("candidate", "suggestion")
            .agg(F.min(F.struct(F.greatest("heads", "tails"), "head", "tail")).alias("cut"))
            .select("candidate", "suggestion", "cut.head", "cut.tail"))


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Short rows over all tasks: they become very many, so their size does not tell the work."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def shortened(parts: DataFrame, most: int) -> DataFrame:
    """A ``key`` for each part ``p`` and for all that it becomes without up to ``most`` characters."""
    parts = spread(parts, "p").select("*", F.col("p.text").alias("text"))
    for _ in range(most):
        # Place 0 leaves the text whole.
        parts = parts.select("*", F.explode(F.sequence(F.lit(0), F.length("text"))).alias("gone"))
        rest = F.substring(F.col("text"), F.col("gone") + 1, F.length("text"))
        parts = parts.withColumn("text", F.concat(
            F.substring(F.col("text"), F.lit(1), F.col("gone") - 1), rest)).drop("gone")
    return parts.withColumn("key", F.xxhash64("p.end", "p.size", "text")).drop("p", "text")
