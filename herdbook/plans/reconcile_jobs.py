"""Jobs that reconcile an import of all documents with the registry, and write its outputs.

Jobs that write (staging, registry append, report) work on a copy of the
registry inside a fresh workspace folder under the session's checkpoint
folder, so the source tables are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.functions.text import strip_separator as remove_separator
from herdbook.operators import consolidation, hierarchy, inference, name_matching, profiling, receipts, reconcile, report
from herdbook.plans import importer, sequential
from herdbook.session import materialize, new_run_id, scratch_path, shared_dir
from herdbook.sources import schemas, sinks, tables


def _staged(spark: SparkSession, tables_dir: str, keep_order: bool = False) -> DataFrame:
    return importer.stored_staging(tables.pedigree_docs(spark, tables_dir), keep_order=keep_order)


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.registry_animals(spark, tables_dir)


def _divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.divergence_rows(_staged(spark, tables_dir), _registry(spark, tables_dir))


def workspace(spark: SparkSession, tables_dir: str, name: str) -> dict:
    """A fresh folder with a private copy of the registry for a job that writes."""
    root = f"{shared_dir(spark)}/jobs/{name}-{new_run_id()}"
    registry_path = f"{root}/registry_animals"
    _registry(spark, tables_dir).write.parquet(registry_path)
    return {"root": root, "registry": registry_path, "staging": f"{root}/staging", "reports": f"{root}/reports"}


def new_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged animals that the registry does not hold yet."""
    return reconcile.new_records(_staged(spark, tables_dir), _registry(spark, tables_dir))


def match_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged animal paired with every registry row of the same key."""
    return reconcile.match_records(_staged(spark, tables_dir), _registry(spark, tables_dir))


def detect_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pairs whose birth day or sex differ, with the two flags."""
    pairs = reconcile.match_records(_staged(spark, tables_dir), _registry(spark, tables_dir))
    return reconcile.detect_divergences(pairs).select("identificador", "nome", "animal_id", "date_flag", "sex_flag")


def divergent_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The differing fields of each divergent pair as one label."""
    pairs = reconcile.match_records(_staged(spark, tables_dir), _registry(spark, tables_dir))
    labelled = reconcile.divergent_fields(reconcile.detect_divergences(pairs))
    return labelled.select("identificador", "nome", "animal_id", "CamposDivergentes")


def report_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence rows under report column names carrying their display labels."""
    return report.report_labels(_divergences(spark, tables_dir))


def report_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detailed report sheet."""
    return report.report_detail(_divergences(spark, tables_dir))


def divergence_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergent rows and how many carry each flag."""
    return report.divergence_totals(_divergences(spark, tables_dir))


def divergence_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergent rows per kind of divergence, most frequent first."""
    return report.divergence_frequency(report.report_detail(_divergences(spark, tables_dir)))


def column_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report column, the longest rendered value and the display width it needs."""
    return report.column_length_profile(report.report_detail(_divergences(spark, tables_dir)))


def cell_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each disagreeing value pair of the report, one row per raised flag."""
    return report.cell_differences(report.report_detail(_divergences(spark, tables_dir)))


def summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divergence totals as a two-column metric table."""
    return report.summary_table(report.divergence_totals(_divergences(spark, tables_dir)))


def strip_separator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence labels with the separator removed for display."""
    rows = _divergences(spark, tables_dir)
    return rows.select("Identificador", "nome", remove_separator("CamposDivergentes").alias("label"))


def divergences_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence rows and flags per delivered batch file."""
    staged = _staged(spark, tables_dir, keep_order=True)
    rows = reconcile.divergence_rows(staged, _registry(spark, tables_dir), extra=("batch_file",))
    return rows.groupBy("batch_file").agg(
        F.count("*").cast("bigint").alias("divergent_rows"),
        F.sum("Divergencia_DataNascimento").cast("bigint").alias("date_flags"),
        F.sum("Divergencia_Sexo").cast("bigint").alias("sex_flags"))


def reconciliation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch file: staged animals that are new, already registered, and divergent."""
    staged = _staged(spark, tables_dir, keep_order=True)
    registry = _registry(spark, tables_dir)
    key = ["identificador", "nome"]
    pairs = reconcile.match_records(staged, registry)
    matched = pairs.select(*key).distinct().withColumn("_matched", F.lit(1))
    divergent = reconcile.detect_divergences(pairs).select(*key).distinct().withColumn("_divergent", F.lit(1))
    marked = staged.join(matched, key, "left").join(divergent, key, "left")
    return marked.groupBy("batch_file").agg(
        F.count("*").cast("bigint").alias("staged"),
        F.count_if(F.col("_matched").isNull()).cast("bigint").alias("new"),
        F.count_if(F.col("_matched").isNotNull()).cast("bigint").alias("matched"),
        F.count_if(F.col("_divergent").isNotNull()).cast("bigint").alias("divergent"))


def dangling_parent_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged parent links to animals neither staged nor registered."""
    return profiling.dangling_parent_links(_staged(spark, tables_dir), _registry(spark, tables_dir))


def staging_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a staging table's contents with this import's rows and read it back."""
    return sinks.staging_overwrite(_staged(spark, tables_dir), scratch_path(spark, "staging"))


def master_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append this import's new animals to a copy of the registry and return it."""
    ws = workspace(spark, tables_dir, "master_append")
    sinks.master_append(_staged(spark, tables_dir), ws["registry"])
    return spark.read.schema(schemas.REGISTRY).parquet(ws["registry"])


def report_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write this import's divergence report and return its summary rows."""
    divergences = materialize(_divergences(spark, tables_dir), "divergences")
    return sinks.report_sink(divergences, scratch_path(spark, "reports"))


def import_and_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full import of all documents against a copy of the registry; returns the divergences."""
    ws = workspace(spark, tables_dir, "import")
    result = importer.import_and_reconcile(tables.pedigree_docs(spark, tables_dir), ws["registry"],
                                           ws["staging"], ws["reports"])
    return result.divergences.select(*schemas.DIVERGENCE_COLUMNS)


def missing_sex_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged animals with an empty or unknown sex, with the sex inferred from pedigree and name."""
    return inference.infer_missing_sex(_staged(spark, tables_dir), _registry(spark, tables_dir))


def sequential_batch_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the accepted, announced files one run per file in submission order; the appended rows."""
    ws = workspace(spark, tables_dir, "sequential_batch_import")
    return sequential.sequential_batch_import(tables.pedigree_docs(spark, tables_dir),
                                              tables.batch_manifest(spark, tables_dir), ws["registry"],
                                              f"{ws['root']}/state", ws["reports"])


def batch_import_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sequential per-file import, then report per file its run order and animals appended."""
    ws = workspace(spark, tables_dir, "batch_import_history")
    manifest = tables.batch_manifest(spark, tables_dir)
    sequential.sequential_batch_import(tables.pedigree_docs(spark, tables_dir), manifest, ws["registry"],
                                       f"{ws['root']}/state", ws["reports"])
    return sequential.import_history(spark, f"{ws['root']}/state", manifest)


def consolidated_animals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per animal from documents, flat batches and registry, whatever registration each of them uses."""
    return consolidation.consolidate_animals(importer.flatten_documents(tables.pedigree_docs(spark, tables_dir)),
                                             tables.flat_records(spark, tables_dir), _registry(spark, tables_dir))


def consolidated_pedigree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One father and one mother per animal, from everything that documents, flat batches and registry say."""
    return consolidation.consolidate_pedigree(importer.flatten_documents(tables.pedigree_docs(spark, tables_dir)),
                                              tables.flat_records(spark, tables_dir), _registry(spark, tables_dir))


def unidentified_animal_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered animals that nodes without identifier probably stand for, despite misspelt names."""
    occurrences = importer.flatten_documents(tables.pedigree_docs(spark, tables_dir))
    return name_matching.match_unidentified(profiling.unidentified_animals(occurrences), _registry(spark, tables_dir))


def delivery_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each association a receipt that says what the import did with every element it delivered."""
    scan = hierarchy.scan_documents(tables.pedigree_docs(spark, tables_dir))
    outcomes = receipts.element_outcomes(scan, _registry(spark, tables_dir), tables.batch_manifest(spark, tables_dir))
    return receipts.write_receipts(outcomes, scratch_path(spark, "receipts"))
