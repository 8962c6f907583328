"""Small helpers that the corpus operators share: intermediate tables and joins whose small side is measured."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.session import discard, scratch_path

#: Largest measured size, in bytes of Parquet, of a table that is sent to every executor.
BROADCAST_BYTES = 24 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps neither recompute it nor lose it with an executor."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_bytes(spark: SparkSession, table: DataFrame) -> int:
    """Size on storage of a table made by :func:`stored`, from the file system's own listing."""
    files = table.inputFiles()
    if not files:
        return 0
    folder = spark._jvm.org.apache.hadoop.fs.Path(files[0]).getParent()
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()


def join_stored(large: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join with a table made by :func:`stored`: sent to all executors if its measured size allows, else shuffled."""
    if stored_bytes(large.sparkSession, small) <= BROADCAST_BYTES:
        small = F.broadcast(small)
    return large.join(small, on, how)


def join_shuffled(large: DataFrame, other: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join with a table that grows with the corpus: never sent to all executors, so the plan is the same at every size."""
    return large.join(other.hint("merge"), on, how)


def drop_stored(*tables: DataFrame) -> None:
    """Delete tables made by :func:`stored` that nothing reads any more."""
    for table in tables:
        discard(table)


def fresh_name(prefix: str) -> str:
    """A column name that no caller's column can clash with."""
    return f"_{prefix}_{uuid.uuid4().hex[:8]}"


def let(value, use):
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]
