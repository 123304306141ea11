"""Spark session set-up and the shared folder for persisted tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "lumenstat",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the session zone in UTC."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; persisted tables live below it.

    On a cluster this must be a shared file system (HDFS, object store). It is read from
    the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the checkpoint root for this library's persisted tables."""
    return "/".join([checkpoint_root(spark), "lumenstat", *parts])


# Bumped whenever the layout or meaning of a persisted table changes.
FORMAT_VERSION = 6


def digest(*parts) -> str:
    """Short stable digest of parameters, used to key persisted tables."""
    h = hashlib.sha1()
    h.update(f"v{FORMAT_VERSION}".encode())
    for p in parts:
        h.update(repr(p).encode())
        h.update(b"\0")
    return h.hexdigest()[:16]


def table_path(source_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a source folder."""
    return os.path.join(source_dir, f"{name}.parquet")
