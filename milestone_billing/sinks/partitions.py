"""Write and inspect one ``as_of=YYYY-MM-DD`` partition of a table.

A partition is written by overwriting its own folder, so a rerun replaces
that date entirely -- also when the new result is empty -- while other
dates stay.  Spark's file committer publishes a partition's files and its
``_SUCCESS`` marker only when the whole write job commits, so a partition
without the marker is incomplete and is redone whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MADE_FROM = "made_from"


def partition_path(table_path: str, as_of: str | dt.date) -> str:
    return f"{table_path.rstrip('/')}/as_of={as_of}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def entry_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies in a folder; none if it does not exist."""
    fs, hpath = _fs_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def single_file_state(spark: SparkSession, path: str) -> str:
    """Size and time of the file at ``path``; empty text for a folder or nothing."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isFile():
        return ""
    status = fs.getFileStatus(hpath)
    return f"{status.getLen()} {status.getModificationTime()}"


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """Names, sizes and times of all files below ``paths``, as one text."""
    found = []
    for path in paths:
        fs, hpath = _fs_path(spark, path)
        files = fs.listFiles(hpath, True) if fs.exists(hpath) else None
        while files is not None and files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return "\n".join(sorted(found))


def partition_complete(spark: SparkSession, table_path: str, as_of: str | dt.date,
                       made_from: str | None = None) -> bool:
    """Whether a committed job wrote the partition of ``as_of``, from ``made_from`` if given."""
    path = partition_path(table_path, as_of)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return False
    if made_from is None:
        return True
    first = spark.read.parquet(path).schema.fields[0]
    return first.metadata.get(MADE_FROM) == made_from


def write_partition(df: DataFrame, table_path: str, as_of: str | dt.date,
                    made_from: str | None = None) -> str:
    """Replace the ``as_of`` partition of ``table_path`` with ``df`` (without an as_of column).

    ``made_from`` names the inputs and parameters.  It is kept with the schema
    in the files themselves, so it always belongs to the rows beside it.
    """
    path = partition_path(table_path, as_of)
    rows = df.drop("as_of")
    if made_from is not None:
        rows = rows.withMetadata(rows.columns[0], {MADE_FROM: made_from})
    rows.write.mode("overwrite").parquet(path)
    return path


#: Every value is quoted, so that white space, line breaks and empty text survive.  A reader would
#: take the text of ``nullValue`` for NULL; this character is reserved and stands in no text.
CSV_TEXT = {"header": "true", "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
            "nullValue": "\ufdd0"}


def write_csv_partition(df: DataFrame, table_path: str, as_of: str | dt.date) -> str:
    """Replace the ``as_of`` partition with comma-separated text under a header of column names.

    NULL is written as the reserved character, so columns for people should have none.
    """
    path = partition_path(table_path, as_of)
    (df.write.mode("overwrite").options(**CSV_TEXT).option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_csv_partition(spark: SparkSession, table_path: str, as_of: str | dt.date, schema
                       ) -> DataFrame:
    """The rows of a partition written as text."""
    return spark.read.schema(schema).options(**CSV_TEXT).option("multiLine", True).csv(
        partition_path(table_path, as_of))


def read_partition(spark: SparkSession, table_path: str, as_of: str | dt.date,
                   schema=None) -> DataFrame:
    """The rows of one partition with its ``as_of`` column restored."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(partition_path(table_path, as_of))
    return df.withColumn("as_of", F.lit(str(as_of)).cast("date"))


def partition_rows(spark: SparkSession, table_path: str, as_of: str | dt.date) -> int:
    """Row count of a written partition, from its files' footers where possible."""
    return spark.read.parquet(partition_path(table_path, as_of)).count()
