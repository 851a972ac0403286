"""Versioned snapshots: each write goes to a new version folder, and
readers take the newest complete version.

Parquet has no MERGE or DELETE, and jobs never delete what earlier runs
wrote, so replacing a table means publishing a new version beside the old
ones.  A version is complete once Spark's ``_SUCCESS`` marker exists."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, whatever folder it is relative to."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def new_version_name() -> str:
    """Sortable, unique version folder name."""
    return f"version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet", gathered: bool = False) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; returns
    the version folder.  Earlier versions stay untouched.

    Rows are first gathered by the ``partition_by`` columns, so the number of
    files follows the data: small partitions get one file, and adaptive
    execution splits large ones.  ``gathered`` rows already stand so."""
    path = f"{table_dir.rstrip('/')}/{new_version_name()}"
    save_split(df, path, partition_by or [], fmt, gathered)
    return path


def save_split(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", gathered: bool = False) -> None:
    """Write ``df`` to the new folder ``path``, split by ``partition_by``.  The
    folders are named for copies of those columns (``by_...``), as a folder
    name can't tell an empty text from a missing one; the files keep both."""
    if partition_by:
        df = df if gathered else df.hint("rebalance", *[F.col(name) for name in partition_by])
        df = df.withColumns({f"by_{name}": F.col(name) for name in partition_by})
    df.write.mode("errorifexists").format(fmt).partitionBy(*[f"by_{name}" for name in partition_by]).save(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The rows stored at ``path`` with the columns and types of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest complete version of a table, or None."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return None
    best = None
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker) and (best is None or name > best):
                best = name
    return None if best is None else f"{table_dir.rstrip('/')}/{best}"


def read_latest(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame | None:
    path = latest_version(spark, table_dir)
    return None if path is None else spark.read.format(fmt).load(path)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders in ``path`` by name; none if it doesn't exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(f"{path.rstrip('/')}/{status.getPath().getName()}" for status in fs.listStatus(hpath) if status.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` has ended."""
    fs, hpath = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(hpath)
