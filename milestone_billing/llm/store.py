"""Tables that a job writes once and reads several times."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from milestone_billing.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared work folder and read it back.

    This cuts the lineage: a lost executor costs a new read and no new
    computation.  Every call takes a folder of its own.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """One table of the export folder."""
    return spark.read.parquet(f"{export_dir.rstrip('/')}/{name}.parquet")
