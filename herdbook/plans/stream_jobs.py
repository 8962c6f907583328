"""Streaming jobs run to completion over the document table: each processes every file
available now, then returns its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdbook.session import new_run_id, shared_dir, table_path
from herdbook.sources import tables
from herdbook.streaming import documents as stream


# Reference SQL (DuckDB) for the final counts of the registration stream.
REGISTRATIONS_PER_DAY_SQL = """
WITH e AS (SELECT DISTINCT batch_file, root_pos, registered_at, received_at, doc FROM pedigree_docs)
SELECT CAST(registered_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS documents
FROM e
WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_array_length(json_keys(doc)) > 0
  AND registered_at IS NOT NULL AND received_at <= registered_at + INTERVAL 30 DAY
GROUP BY 1
"""


def _out(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/jobs/{name}-{new_run_id()}"


def streaming_document_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-seen copy of each animal across the arriving documents."""
    out = _out(spark, "streaming_document_import")
    stream.start_document_import(spark, table_path(tables_dir, "pedigree_docs"), out).awaitTermination()
    return stream.imported_animals(spark, out)


def streaming_registration_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time registrations per day of registration."""
    out = _out(spark, "streaming_registration_counts")
    stream.start_registration_counts(spark, table_path(tables_dir, "pedigree_docs"), out).awaitTermination()
    return stream.registration_counts(spark, out)


def streaming_divergence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for arriving top-level animals that disagree with the registry."""
    out = _out(spark, "streaming_divergence_alerts")
    registry = tables.registry_animals(spark, tables_dir)
    stream.start_divergence_alerts(spark, table_path(tables_dir, "pedigree_docs"), registry, out).awaitTermination()
    return stream.alerts(spark, out)


def divergence_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and by which file each disagreement with the registry arose, and what settled it."""
    out = _out(spark, "divergence_cases")
    registry = tables.registry_animals(spark, tables_dir)
    stream.start_divergence_cases(spark, table_path(tables_dir, "pedigree_docs"), registry, out).awaitTermination()
    return stream.divergence_cases(spark, out)
