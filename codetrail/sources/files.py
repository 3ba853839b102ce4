"""Small file-system helpers over Hadoop's FileSystem API (works on any
Spark-supported store: local, HDFS, object stores)."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def delete(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller wrote itself in this run."""
    fs, p = _fs_and_path(spark, folder)
    fs.delete(p, True)


def has_data(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds data files, with or without a marker."""
    fs, p = _fs_and_path(spark, folder)
    return bool(fs.exists(p)) and any(s.getPath().getName()[0] not in "_." for s in fs.listStatus(p))


def fingerprint(spark: SparkSession, folder: str) -> str:
    """A digest of the names, sizes and times of all files under ``folder``."""
    fs, p = _fs_and_path(spark, folder)
    files, seen = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """A folder written by a Spark job is complete once its job committed,
    which is when the ``_SUCCESS`` marker appears."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")
