"""Named Parquet tables inside a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenstat.session import table_path


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def stream_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table as a stream of its files, which may be one file or a folder of them.

    Spark takes a plain path for a folder; in braces, which match the name alone, it may be either.
    """
    path = table_path(source_dir, name)
    folder, _, last = path.rpartition("/")
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{folder}/{{{last}}}")
