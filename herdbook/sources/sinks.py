"""Sinks: staging, the master registry, divergence reports and JSON documents."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.operators.ordering import with_global_position
from herdbook.operators.report import (
    FREQUENCY_LABELS, LABEL, divergence_frequency, divergence_totals, report_detail, summary_table)
from herdbook.operators.reconcile import new_records
from herdbook.session import materialize, materialize_observed, new_run_id, path_exists
from herdbook.sources import schemas
from herdbook.sources.documents import allow_repeated_keys, json_element
from herdbook.sources.versions import read_latest, write_version
from herdbook.operators.scalars import with_scalars

log = logging.getLogger(__name__)

# Folder name of a report and the names of its three tables.
REPORT_PREFIX = "Relatorio_Divergencias_"
DETAIL_SHEET, SUMMARY_SHEET, STATISTICS_SHEET = "Detalhado", "Resumo", "Estatísticas"
# The statistics list the most frequent kind of divergence first.
STATISTICS_ORDER = FREQUENCY_LABELS["Quantidade"]


def staging_overwrite(staged: DataFrame, staging_root: str, run_id: str | None = None) -> DataFrame:
    """Replace the staging table's contents with ``staged`` and return the table read back.

    Each run writes a complete new version; readers see the old rows until the
    new version is committed and only the new rows afterwards.
    """
    spark = staged.sparkSession
    write_version(staged.select(*schemas.STAGING_COLUMNS), staging_root, run_id or new_run_id())
    return read_latest(spark, staging_root)


def master_append(staged: DataFrame, registry_path: str) -> int:
    """Append the staged animals that the registry lacks; return how many were added.

    Insert-only: existing rows are never changed. The new rows are computed
    and written aside before the append, since a lazy anti-join against the
    registry would see its own output. New ``animal_id`` values continue after
    the registry's largest one, numbered in key order, so a rerun, or the
    completion of an append that stopped part-way, adds each key exactly once.
    """
    spark = staged.sparkSession
    registry = spark.read.schema(schemas.REGISTRY).parquet(registry_path)
    fresh, seen = materialize_observed(new_records(staged, registry), "new_animals", rows=F.count(F.lit(1)))
    if not seen["rows"]:
        return 0
    top = registry.agg(F.coalesce(F.max("animal_id"), F.lit(0)).alias("top"))
    numbered = with_global_position(fresh, ["identificador", "nome"], "position")
    rows = (with_scalars(numbered, top)
            .select((F.col("top") + F.col("position")).alias("animal_id"),
                    *[c for c in schemas.REGISTRY_COLUMNS if c != "animal_id"]))
    rows.write.mode("append").parquet(registry_path)
    log.info("appended %d new animal(s) to the registry", seen["rows"])
    return seen["rows"]


def with_display_labels(df: DataFrame) -> DataFrame:
    """Rename report columns to their display labels for writing."""
    return df.select(*[F.col(f.name).alias(f.metadata.get(LABEL, f.name)) for f in df.schema.fields])


def report_tables(divergences: DataFrame, by: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The detail, summary and statistics tables by name, for all rows or for each value of ``by``."""
    detail = report_detail(divergences, keep=by)
    return {DETAIL_SHEET: detail, SUMMARY_SHEET: summary_table(divergence_totals(divergences, by=by), keep=by),
            STATISTICS_SHEET: divergence_frequency(detail, by=by)}


def write_report_tables(divergences: DataFrame, folder: str) -> None:
    """Write the three report tables under ``folder``."""
    for name, table in report_tables(divergences).items():
        with_display_labels(table).write.mode("errorifexists").option("header", "true").csv(f"{folder}/{name}")


# A report of one of many runs is the folder <RUN_FOLDER>=<run> with a sub-folder <TABLE_FOLDER>=<name> per table.
RUN_FOLDER, TABLE_FOLDER = REPORT_PREFIX.rstrip("_"), "tabela"


def written_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The tables that :func:`write_reports_by_run` has written to ``out_dir`` so far, by run and name."""
    columns = f"{RUN_FOLDER} string, {TABLE_FOLDER} string"
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], columns)
    return materialize(spark.read.schema(f"value string, {columns}").text(out_dir).select(RUN_FOLDER, TABLE_FOLDER).distinct(),
                       "written-reports")


def write_reports_by_run(divergences: DataFrame, out_dir: str, written: DataFrame | None = None) -> None:
    """Write one report for each value of ``run``, all runs together in one job per table.

    A run's report has one CSV file per table. Tables that are there already are left alone, so a repeated call completes
    what an interrupted one began. Finding them opens every report, so a caller that writes different runs in several
    calls looks once, before the first, and passes what :func:`written_reports` gave as ``written``.
    """
    spark = divergences.sparkSession
    # A given number is kept, however little data there is: the many small files are what takes time.
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = written_reports(spark, out_dir) if written is None else written
    for name, table in report_tables(divergences, by=("run",)).items():
        rows = with_display_labels(table).withColumnRenamed("run", RUN_FOLDER)
        rows = rows.join(written.where(F.col(TABLE_FOLDER) == name).select(RUN_FOLDER), RUN_FOLDER, "left_anti")
        order = [F.desc(STATISTICS_ORDER)] if name == STATISTICS_SHEET else []
        (rows.withColumn(TABLE_FOLDER, F.lit(name)).repartition(writers, RUN_FOLDER, TABLE_FOLDER)
         .sortWithinPartitions(RUN_FOLDER, *order).write.mode("append").partitionBy(RUN_FOLDER, TABLE_FOLDER)
         .option("header", "true").csv(out_dir))


def report_sink(divergences: DataFrame, out_dir: str, run_id: str | None = None,
                rows: int | None = None) -> DataFrame:
    """Write the report tables of one run; return the summary rows.

    Writes ``Detalhado``, ``Resumo`` and ``Estatísticas`` as CSV with the
    display labels as headers under ``<out_dir>/Relatorio_Divergencias_<run_id>/``.
    With no divergences nothing is written and no rows are returned. A run
    never overwrites another run's folder. ``rows``, when the caller already
    knows the number of divergences, saves the emptiness check.
    """
    spark = divergences.sparkSession
    if (rows == 0) if rows is not None else divergences.isEmpty():
        log.info("no divergences found; no report written")
        return spark.createDataFrame([], "Metrica string, Valor bigint")
    folder = f"{out_dir.rstrip('/')}/{REPORT_PREFIX}{run_id or new_run_id()}"
    write_report_tables(divergences, folder)
    log.info("report written to %s", folder)
    return spark.read.option("header", "true").schema("Metrica string, Valor bigint").csv(
        f"{folder}/{SUMMARY_SHEET}")


def write_json_lines(docs: DataFrame, out_dir: str, doc_as_text: bool = False) -> None:
    """Write ``batch_file, root_pos, doc`` as JSON lines.

    By default ``doc`` is embedded as a JSON value (elements that are not
    valid JSON are left out); with ``doc_as_text`` it is kept as a JSON
    string holding the element's exact text, malformed ones included.
    """
    if doc_as_text:
        payload = F.col("doc")
        rows = docs
    else:
        allow_repeated_keys(docs.sparkSession)
        payload = json_element(F.col("doc"))
        rows = docs.where(payload.isNotNull())
    line = F.to_json(F.struct(F.col("batch_file"), F.col("root_pos"), payload.alias("doc")))
    rows.select(line.alias("value")).write.mode("errorifexists").text(out_dir)


def read_json_lines(spark: SparkSession, path: str, doc_as_text: bool = False) -> DataFrame:
    """Read what :func:`write_json_lines` wrote, as ``batch_file, root_pos, doc`` text."""
    v = F.parse_json(F.col("value"))
    if doc_as_text:
        doc = F.variant_get(v, "$.doc", "string")
    else:
        doc = F.to_json(F.variant_get(v, "$.doc", "variant"))
    return spark.read.text(path).select(
        F.variant_get(v, "$.batch_file", "string").alias("batch_file"),
        F.variant_get(v, "$.root_pos", "bigint").alias("root_pos"),
        doc.alias("doc"))
