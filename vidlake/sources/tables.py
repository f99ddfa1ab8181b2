"""Read the parquet tables of a tables folder: ``{tables_dir}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; column pruning and filters reach the parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed snapshot rows (``landing_videos``)."""
    return read_table(spark, tables_dir, "landing_videos")


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a table with their size and time of change, read from their listing alone."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        "path", F.col("length").alias("size"), F.col("modificationTime").alias("changed_at"))
