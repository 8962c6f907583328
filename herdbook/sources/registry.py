"""The registry and staging tables over JDBC, for deployments that keep them in a database.

Reads are split into parallel range queries on the surrogate id; writes are
batched per partition. The connection (URL, driver, credentials) comes from
the caller. The Parquet forms in :mod:`herdbook.sources.sinks` are the
default; these give the same tables when the registry lives in a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.sources import schemas

# Rows per multi-row insert statement.
INSERT_BATCH_ROWS = 100


def read_registry_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                       partitions: int = 64) -> DataFrame:
    """Read the registry with ``partitions`` parallel range queries on ``animal_id``."""
    options = {**properties, "preferTimestampNTZ": "true"}
    bounds = spark.read.jdbc(url, f"(SELECT MIN(animal_id) AS lo, MAX(animal_id) AS hi FROM {table}) b",
                             properties=options).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], schemas.REGISTRY)
    registry = spark.read.jdbc(url, table, column="animal_id", lowerBound=int(bounds["lo"]),
                               upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=options)
    return registry.select(*[F.col(f.name).cast(f.dataType) for f in schemas.REGISTRY.fields])


def overwrite_staging_jdbc(staged: DataFrame, url: str, table: str, properties: dict) -> None:
    """Replace the staging table's rows, keeping its definition (TRUNCATE, then batched inserts)."""
    (staged.select(*schemas.STAGING_COLUMNS).write.mode("overwrite").option("truncate", "true")
     .option("batchsize", INSERT_BATCH_ROWS).jdbc(url, table, properties=properties))


def append_registry_jdbc(rows: DataFrame, url: str, table: str, properties: dict) -> None:
    """Append already numbered registry rows with batched inserts."""
    (rows.select(*schemas.REGISTRY_COLUMNS).write.mode("append").option("batchsize", INSERT_BATCH_ROWS)
     .jdbc(url, table, properties=properties))
