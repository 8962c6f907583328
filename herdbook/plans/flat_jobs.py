"""Jobs over flat animal batches: the cleaning steps one by one, and the flat reconciliation.

Rows equal in (batch_file, line_no) are re-sent copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.functions import (
    empty_to_null as _empty_to_null, fill_missing as _fill_missing, normalize_text as _normalize_text,
    parse_date as _parse_date, resolve_identifier as _resolve_identifier, shift_year as _shift_year)
from herdbook.functions import duckdb_sql as sql
from herdbook.operators import cleaning
from herdbook.plans import importer
from herdbook.session import materialize_observed
from herdbook.sources import tables

KEY = ["batch_file", "line_no"]

# Reference SQL (DuckDB) for each job below, over the table views.
_FLAT = "(SELECT DISTINCT * FROM flat_records)"
_IDENT = sql.identifier()

NORMALIZED_TEXT_SQL = (f"SELECT batch_file, line_no, {sql.normalize('nome')} AS nome_norm, "
                       f"{sql.normalize('sexo')} AS sexo_norm FROM {_FLAT}")
PARSED_DATES_SQL = f"SELECT batch_file, line_no, {sql.parse_date('dataNascimento')} AS parsed FROM {_FLAT}"
EMPTY_RGD_AS_NULL_SQL = f"SELECT batch_file, line_no, nullif(RGD, '') AS RGD, RGN FROM {_FLAT}"
FILLED_VALUES_SQL = (f"SELECT batch_file, line_no, {_IDENT} AS identificador, coalesce(nome, '') AS nome_filled, "
                     f"coalesce(sexo, '') AS sexo_filled FROM {_FLAT}")
SHIFTED_DATES_SQL = (f"SELECT batch_file, line_no, CASE WHEN strftime(p, '%m-%d') = '02-29' THEN NULL "
                     f"ELSE p + INTERVAL 2 YEAR END AS shifted FROM (SELECT batch_file, line_no, "
                     f"{sql.parse_date('dataNascimento')} AS p FROM {_FLAT})")
RESOLVED_IDENTIFIERS_SQL = f"SELECT batch_file, line_no, {_IDENT} AS identificador FROM {_FLAT}"
IDENTIFIED_ROWS_SQL = (f"SELECT batch_file, line_no, {_IDENT} AS identificador, RGN, RGD, nome, sexo, "
                       f"dataNascimento FROM {_FLAT} WHERE {_IDENT} IS NOT NULL")
DATED_ROWS_SQL = (f"SELECT batch_file, line_no, {_IDENT} AS identificador, "
                  f"{sql.parse_date('dataNascimento')} AS dataNascimento FROM {_FLAT} "
                  f"WHERE {_IDENT} IS NOT NULL AND {sql.parse_date('dataNascimento')} IS NOT NULL")
INVALID_DATE_COUNT_SQL = (f"SELECT CAST(count(*) AS BIGINT) AS invalid_dates FROM {_FLAT} "
                          f"WHERE {_IDENT} IS NOT NULL AND {sql.parse_date('dataNascimento')} IS NULL")
WITHOUT_SENTINEL_SQL = (f"SELECT batch_file, line_no, {_IDENT} AS identificador FROM {_FLAT} "
                        f"WHERE {_IDENT} IS DISTINCT FROM 'nan'")
FIRST_PER_BUSINESS_KEY_SQL = (
    f"SELECT identificador, nome, batch_file, line_no FROM (SELECT {_IDENT} AS identificador, "
    f"{sql.normalize('nome')} AS nome, batch_file, line_no, row_number() OVER (PARTITION BY {_IDENT}, "
    f"{sql.normalize('nome')} ORDER BY batch_file, line_no) AS rn FROM {_FLAT} WHERE {_IDENT} IS NOT NULL) "
    f"WHERE rn = 1")
FLAT_DIVERGENCES_SQL = f"""
WITH staged AS (
  SELECT * FROM (
    SELECT {sql.identifier("nullif(RGD, '')", 'RGN')} AS identificador, {sql.normalize('nome')} AS nome,
           {sql.normalize('sexo')} AS sexo, {sql.parse_date('dataNascimento')} AS born,
           row_number() OVER (PARTITION BY {sql.identifier("nullif(RGD, '')", 'RGN')}, {sql.normalize('nome')}
                              ORDER BY batch_file, line_no) AS rn
    FROM {_FLAT}
    WHERE {_IDENT} IS NOT NULL AND {sql.parse_date('dataNascimento')} IS NOT NULL)
  WHERE rn = 1 AND identificador <> 'nan'),
registry AS (
  SELECT {_IDENT} AS identificador, {sql.normalize('nome')} AS nome, {sql.normalize('sexo')} AS sexo,
         CAST(dataNascimento AS DATE) AS born FROM registry_animals),
flagged AS (
  SELECT s.identificador AS Identificador, s.nome, r.born AS DataNascimento_Banco, r.sexo AS Sexo_Banco,
         CAST(s.born AS DATE) AS DataNascimento_Importacao, s.sexo AS Sexo_Importacao,
         CASE WHEN r.born IS NOT DISTINCT FROM CAST(s.born AS DATE) THEN 0 ELSE 1 END AS Divergencia_DataNascimento,
         CASE WHEN r.sexo = s.sexo THEN 0 ELSE 1 END AS Divergencia_Sexo
  FROM staged s JOIN registry r ON s.identificador = r.identificador AND s.nome = r.nome)
SELECT *, concat_ws('; ', CASE WHEN Divergencia_DataNascimento = 1 THEN 'DataNascimento' END,
                     CASE WHEN Divergencia_Sexo = 1 THEN 'Sexo' END) AS CamposDivergentes
FROM flagged WHERE Divergencia_DataNascimento = 1 OR Divergencia_Sexo = 1
"""


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.flat_records(spark, tables_dir).dropDuplicates(KEY)


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and sexes with missing as '', outer white space removed, upper-cased."""
    return _flat(spark, tables_dir).select(*KEY, _normalize_text("nome").alias("nome_norm"),
                                           _normalize_text("sexo").alias("sexo_norm"))


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth dates parsed from ISO 8601 text, null where that fails."""
    return _flat(spark, tables_dir).select(*KEY, _parse_date("dataNascimento").alias("parsed"))


def empty_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An empty definitive registration read as missing; other values untouched."""
    return _flat(spark, tables_dir).select(*KEY, _empty_to_null("RGD").alias("RGD"), "RGN")


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier filled from the birth registration; missing name and sex as ''."""
    return _flat(spark, tables_dir).select(
        *KEY, _resolve_identifier("RGD", "RGN").alias("identificador"),
        _fill_missing("nome", "").alias("nome_filled"), _fill_missing("sexo", "").alias("sexo_filled"))


def shift_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed birth dates moved two years on; null on 29 February."""
    return _flat(spark, tables_dir).select(*KEY, _shift_year(_parse_date("dataNascimento")).alias("shifted"))


def resolve_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's identifier: RGD when non-empty, else RGN as it stands."""
    return _flat(spark, tables_dir).select(*KEY, _resolve_identifier("RGD", "RGN").alias("identificador"))


def require_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that have an identifier ('' counts as one), raw fields kept."""
    rows = cleaning.require_identifier(_flat(spark, tables_dir))
    return rows.select(*KEY, "identificador", "RGN", "RGD", "nome", "sexo", "dataNascimento")


def require_valid_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identified rows whose birth date parses, with the parsed value."""
    rows = cleaning.require_valid_date(cleaning.require_identifier(_flat(spark, tables_dir)))
    return rows.select(*KEY, "identificador", "dataNascimento")


def invalid_date_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many identified rows have a missing or unparseable birth date (logged when any)."""
    identified = cleaning.require_identifier(_flat(spark, tables_dir))
    counted, seen = materialize_observed(cleaning.invalid_date_count(identified), "invalid-dates",
                                         invalid_dates=F.max("invalid_dates"))
    cleaning.warn_dropped_dates(seen)
    return counted


def drop_sentinel_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose identifier is not the export's 'nan' text."""
    rows = cleaning.with_identifier(_flat(spark, tables_dir))
    return cleaning.drop_sentinel_id(rows).select(*KEY, "identificador")


def dedup_business_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first identified row per (identifier, normalized name) in batch order."""
    rows = cleaning.require_identifier(_flat(spark, tables_dir)).withColumn("nome", _normalize_text("nome"))
    return cleaning.dedup_business_key(rows.select("identificador", "nome", *KEY), KEY)


def reconcile_flat_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergences between the cleaned flat batches and the registry."""
    return importer.reconcile_flat_batch(tables.flat_records(spark, tables_dir),
                                         tables.registry_animals(spark, tables_dir))
