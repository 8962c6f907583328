"""Versioned folders: a table whose every write is a new, complete version.

A write goes to ``<root>/version=<run_id>``; Spark's output committer marks
the folder with ``_SUCCESS`` only once all its files are in place, and
readers take the newest marked version. A failed or interrupted write
therefore leaves the previous contents visible, never a mix of old and new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Version names under ``root`` whose write completed, oldest first."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name[len(VERSION_PREFIX):])
    return sorted(names)


def write_version(df: DataFrame, root: str, version: str) -> str:
    """Write ``df`` as a new version of the table at ``root`` and return its folder."""
    target = f"{root.rstrip('/')}/{VERSION_PREFIX}{version}"
    df.write.mode("errorifexists").parquet(target)
    return target


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest complete version of the table at ``root``."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no complete version under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{VERSION_PREFIX}{versions[-1]}")
