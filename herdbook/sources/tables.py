"""Readers for the Parquet tables of a pedigree workspace, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdbook.session import table_path
from herdbook.sources import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def pedigree_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pedigree_docs", schemas.PEDIGREE_DOCS)


def registry_animals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "registry_animals", schemas.REGISTRY)


def flat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flat_records", schemas.FLAT_RECORDS)


def batch_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "batch_manifest", schemas.BATCH_MANIFEST)
