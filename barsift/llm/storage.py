"""Staged tables and whole binary files in whatever store Spark writes to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsift.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read again: computed once, lineage cut."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_files(contents: DataFrame, path: str, closing: str) -> None:
    """Write every row's binary ``content``, followed by ``closing``, as one file under ``path``.

    The text sink puts a column's bytes out unchanged and ends each value with its line
    separator. A format whose files may end in some fixed ASCII text can therefore be written
    through Spark's own commit protocol, so repeated tasks leave no partial or double files.
    """
    (
        contents.select(F.col("content").cast("string").alias("value"))
        .write.option("maxRecordsPerFile", 1)
        .option("lineSep", closing)
        .text(path)
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The non-empty files under ``path`` as (path, content)."""
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
