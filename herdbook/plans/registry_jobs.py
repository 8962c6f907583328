"""Jobs over the master registry: scan, profiles and the pedigree graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.functions.dates import format_date_br, format_date_iso
from herdbook.operators import graph, inbreeding, profiling, reconcile, repairs
from herdbook.functions import duckdb_sql as sql
from herdbook.session import materialize, scratch_path
from herdbook.sources import tables

# Reference SQL (DuckDB) for the jobs below, over the table views.
REGISTRY_SCAN_SQL = (f"SELECT animal_id, {sql.identifier()} AS identificador, {sql.normalize('nome')} AS nome, "
                     f"{sql.normalize('sexo')} AS sexo, CAST(dataNascimento AS DATE) AS dataNascimento, paiId, maeId "
                     f"FROM registry_animals")
DUPLICATE_KEYS_SQL = (f"SELECT identificador, nome, CAST(count(*) AS BIGINT) AS rows, "
                      f"list_sort(list(animal_id)) AS animal_ids "
                      f"FROM ({REGISTRY_SCAN_SQL}) WHERE identificador IS NOT NULL GROUP BY identificador, nome "
                      f"HAVING count(*) >= 2")
TOP_SIRES_SQL = ("SELECT CAST(row_number() OVER (ORDER BY progeny DESC, paiId) AS INT) AS rank, paiId, progeny FROM "
                 "(SELECT paiId, CAST(count(*) AS BIGINT) AS progeny FROM registry_animals "
                 "WHERE paiId IS NOT NULL AND paiId <> '' GROUP BY paiId) ORDER BY progeny DESC, paiId LIMIT 20")
PARENT_ROLE_CONFLICTS_SQL = f"""
WITH roles AS (
  SELECT identificador, CAST(sum(f) AS BIGINT) AS as_father, CAST(sum(m) AS BIGINT) AS as_mother FROM (
    SELECT paiId AS identificador, 1 AS f, 0 AS m FROM registry_animals
    UNION ALL SELECT maeId, 0, 1 FROM registry_animals)
  WHERE identificador IS NOT NULL AND identificador <> '' GROUP BY identificador),
animals AS (SELECT {sql.identifier()} AS identificador, {sql.normalize('sexo')} AS sexo FROM registry_animals
            WHERE {sql.identifier()} IS NOT NULL)
SELECT a.identificador, a.sexo, r.as_father, r.as_mother FROM animals a JOIN roles r USING (identificador)
WHERE (r.as_father > 0 AND a.sexo = 'F') OR (r.as_mother > 0 AND a.sexo = 'M') OR (r.as_father > 0 AND r.as_mother > 0)
"""
FORMATTED_DATES_SQL = ("SELECT animal_id, strftime(dataNascimento, '%d/%m/%Y') AS date_br, "
                       "strftime(dataNascimento, '%Y-%m-%dT%H:%M:%S') AS date_iso FROM registry_animals")


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.registry_animals(spark, tables_dir)


def database_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry with its match key and compared values derived."""
    return reconcile.database_scan(_registry(spark, tables_dir))


def registry_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry keys held by more than one row."""
    return profiling.registry_duplicate_keys(_registry(spark, tables_dir))


def top_sires_by_progeny(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty sires with most offspring in the registry."""
    return profiling.top_sires_by_progeny(_registry(spark, tables_dir))


def parent_role_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered animals whose sex contradicts their role as a father or mother."""
    return profiling.parent_role_conflicts(_registry(spark, tables_dir))


def format_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry birth dates as day-first text and as ISO text."""
    reg = _registry(spark, tables_dir)
    return reg.select("animal_id", format_date_br("dataNascimento").alias("date_br"),
                      format_date_iso("dataNascimento").alias("date_iso"))


def ancestor_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known ancestor of each registered animal, with the generations to it."""
    return graph.ancestor_closure(_registry(spark, tables_dir))


def pedigree_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generations of ancestry recorded for each registered animal."""
    return graph.pedigree_depth(_registry(spark, tables_dir))


def pedigree_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Animals that the parent links make their own ancestor."""
    return graph.pedigree_cycles(_registry(spark, tables_dir))


def family_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected families of the registry's pedigree graph."""
    return graph.family_components(_registry(spark, tables_dir))


def inbreeding_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registered animal's inbreeding coefficient from the whole recorded pedigree."""
    return inbreeding.inbreeding_coefficients(_registry(spark, tables_dir))


def mating_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How inbred the offspring of every registered female and each of the twenty most used sires would be."""
    registry = _registry(spark, tables_dir)
    return inbreeding.mating_forecast(registry, profiling.top_sires_by_progeny(registry).select(F.col("paiId").alias("sire_id")))


def pedigree_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent links to drop so that no animal is its own ancestor or at least as old as a parent; writes the repaired registry."""
    registry = _registry(spark, tables_dir)
    dropped = materialize(repairs.pedigree_repairs(registry), "dropped-links")
    repairs.without_links(registry, dropped).write.parquet(scratch_path(spark, "repaired-registry"))
    return dropped
