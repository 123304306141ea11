"""Persisted intermediate tables: write once, read back, resume after a restart.

Long plans (a split reused by fifteen models) are cut here: the table is written as
Parquet below the shared checkpoint folder and read back, so later stages start from
files instead of recomputing the lineage. A table with a finished version is reused instead of
recomputed when ``resume`` is set; writing adds a version and leaves earlier ones in place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

_OPEN_FILES = 4


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def source_fingerprint(spark: SparkSession, paths: Sequence[str]) -> list[tuple]:
    """(path, length, modification time) of every file under the given paths.

    Keys persisted tables to the exact input they were computed from, so a changed input
    is never served a stale split.
    """
    out = []
    for p in paths:
        fs, hpath = _fs_and_path(spark, p)
        it = fs.listFiles(hpath, True)
        while it.hasNext():
            st = it.next()
            out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return sorted(out)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet, replacing whatever an earlier run left at ``path``.

    Tasks keep a file open for each of a few partitions. By default Spark sorts all rows by partition first,
    which takes about as long as writing them and spills when the table outgrows memory.
    """
    w = df.write.mode("overwrite")
    if not partition_by:
        return w.parquet(path)
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, max(int(before), _OPEN_FILES))
    try:
        w.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(setting, before)


def published(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and read it back.

    Every version has a folder of its own, so results that still read an earlier one keep working.
    """
    version = f"{path}/{time.time_ns()}-{uuid.uuid4().hex}"
    write_table(df, version, partition_by)
    return df.sparkSession.read.parquet(version)


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The newest finished version of the table at ``path``, if there is one."""
    if not path_exists(spark, path):
        return None
    fs, hpath = _fs_and_path(spark, path)
    names = sorted((st.getPath().getName() for st in fs.listStatus(hpath)), reverse=True)
    return next((f"{path}/{n}" for n in names if path_exists(spark, f"{path}/{n}/_SUCCESS")), None)


def persisted(spark: SparkSession, path: str, build: Callable[[], DataFrame],
              partition_by: Sequence[str] = (), resume: bool = True) -> DataFrame:
    """Return the newest version of the table at ``path``, building it first if there is none."""
    version = newest_version(spark, path) if resume else None
    return spark.read.parquet(version) if version else published(build(), path, partition_by)


def stored(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder below the checkpoint root and read it back.

    One pass over the input, unlike ``DataFrame.checkpoint(eager=True)``, which runs its
    plan once to count and again to write. The folder is removed when the application ends.
    """
    from lumenstat.session import work_dir

    spark = df.sparkSession
    path = work_dir(spark, "stored", f"{label}-{uuid.uuid4().hex}")
    write_table(df, path)
    fs, hpath = _fs_and_path(spark, path)
    fs.deleteOnExit(hpath)
    return spark.read.parquet(path)
