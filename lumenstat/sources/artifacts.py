"""Hand named result tables to a later process: one Parquet folder per name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.sources.persist import write_table


def save_artifacts(tables: Mapping[str, DataFrame], out_dir: str) -> None:
    """Write each table under ``out_dir/name``, replacing earlier copies."""
    for name, df in tables.items():
        write_table(df, f"{out_dir.rstrip('/')}/{name}")


def load_artifacts(spark: SparkSession, out_dir: str, names) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{out_dir.rstrip('/')}/{n}") for n in names}


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both tables have the same column names, types and multiset of rows."""
    if [(f.name, f.dataType) for f in a.schema.fields] != [(f.name, f.dataType) for f in b.schema.fields]:
        return False
    diff = a.exceptAll(b).limit(1).count() + b.exceptAll(a).limit(1).count()
    return diff == 0


def archive_and_verify(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Save every table, read each back and report (name, n_rows, ok) per table."""
    rows = []
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_table(df, path)
        back = spark.read.parquet(path)
        # The written copy is the reference for the comparison: the source plan may
        # carry non-nullable flags that Parquet does not keep.
        ok = same_rows(_relax(df), _relax(back))
        rows.append((name, back.count(), ok))
    return spark.createDataFrame(rows, "name string, n_rows long, ok boolean")


def _relax(df: DataFrame) -> DataFrame:
    return df.select([F.col(c) for c in df.columns])
