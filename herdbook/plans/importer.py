"""The import pipeline: documents in, staging, registry append and divergence report out.

Writes happen in a fixed order (staging, then the report, then the registry
append), one writer at a time, and every step can be repeated: rerunning an
import that stopped anywhere finishes it without losing or duplicating an
animal, because the append only adds keys that the registry lacks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from herdbook.operators.cleaning import clean_records, warn_dropped_dates
from herdbook.operators import hierarchy
from herdbook.operators.hierarchy import ORDER, PLACE, flat_animal_records, prune_repeats
from herdbook.operators.reconcile import divergence_rows, new_records
from herdbook.session import materialize, materialize_observed, new_run_id
from herdbook.sources import schemas
from herdbook.sources.documents import log_rejected, read_batch_files
from herdbook.sources.sinks import master_append, report_sink, staging_overwrite

log = logging.getLogger(__name__)


def flatten_documents(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every node occurrence of the accepted documents, each document parsed once."""
    return hierarchy.flatten_documents(docs, carry)


def flat_records_from_documents(docs: DataFrame, per_file: bool = False,
                                scan: hierarchy.DocumentScan | None = None) -> DataFrame:
    """Flat rows kept by the first-visit rule with subtree pruning, in ORDER columns."""
    occ = (scan or hierarchy.scan_documents(docs)).accepted_occurrences()
    return flat_animal_records(occ, prune_repeats(occ, per_file=per_file, carry=(PLACE,)))


def stage_documents(docs: DataFrame, keep_order: bool = False,
                    scan: hierarchy.DocumentScan | None = None, observation: Observation | None = None) -> DataFrame:
    """Staging rows of one import of ``docs``: flatten, prune, clean and deduplicate."""
    return clean_records(flat_records_from_documents(docs, scan=scan), ORDER, keep_order=keep_order, observation=observation)


def stored_staging(docs: DataFrame, keep_order: bool = False) -> DataFrame:
    """Staging rows written once, for jobs that read them several times; rows lost to bad dates are logged."""
    return _stored_with_warning(lambda invalid: stage_documents(docs, keep_order=keep_order, observation=invalid))


def _stored_with_warning(stage: Callable[[Observation], DataFrame]) -> DataFrame:
    invalid = Observation()
    staged = materialize(stage(invalid), "staged")
    warn_dropped_dates(invalid.get)
    return staged


@dataclass
class ImportResult:
    run_id: str
    staging: DataFrame
    divergences: DataFrame
    added: int
    rejected: DataFrame
    invalid_dates: int


def import_and_reconcile(docs: DataFrame, registry_path: str, staging_root: str, report_dir: str,
                         run_id: str | None = None) -> ImportResult:
    """Import ``docs`` in one run and reconcile them with the registry at ``registry_path``.

    Files with a bad name or an invalid element are listed and skipped. The
    staged rows replace the staging table, the divergences are written as a
    report, and new animals are appended to the registry. Running it again
    appends nothing and returns the same divergences.
    """
    spark = docs.sparkSession
    run_id = run_id or new_run_id()
    scan = hierarchy.scan_documents(docs)
    rejected = log_rejected(scan.acceptance().where(~F.col("file_accepted")).select("batch_file", "reason"))
    invalid = Observation(f"invalid_dates_{run_id}")
    staging = staging_overwrite(stage_documents(docs, scan=scan, observation=invalid), staging_root, run_id)
    invalid_dates = warn_dropped_dates(invalid.get)
    registry = spark.read.schema(schemas.REGISTRY).parquet(registry_path)
    divergences, seen = materialize_observed(divergence_rows(staging, registry), "divergences",
                                             rows=F.count(F.lit(1)))
    report_sink(divergences, report_dir, run_id, rows=seen["rows"])
    added = master_append(staging, registry_path)
    return ImportResult(run_id, staging, divergences, added, rejected, invalid_dates)


def import_delivered_files(spark: SparkSession, folder: str, registry_path: str, staging_root: str,
                           report_dir: str) -> DataFrame:
    """Import all delivered JSON array files of ``folder`` in one run and say what became of each.

    Works like :func:`import_and_reconcile`. Returns one row per file: ``batch_file, status, reason, elements,
    staged, appended, divergences``. A bad file is 'rejected' with its reason ('name' or 'content') and no counts.
    """
    run_id = new_run_id()
    delivery = read_batch_files(spark, folder)
    rejected = delivery.files.where("reason is not null")
    log_rejected(rejected.select("batch_file", "reason"))
    staged = stored_staging(delivery.documents, keep_order=True)
    staging = staging_overwrite(staged, staging_root, run_id)
    registry = spark.read.schema(schemas.REGISTRY).parquet(registry_path)
    divergences = materialize(divergence_rows(staged, registry, extra=("batch_file",)), "divergences")
    report_sink(divergences.drop("batch_file"), report_dir, run_id)
    # Counted before the append, after which no staged animal is new.
    fresh = materialize(new_records(staged, registry).groupBy("batch_file").agg(F.count("*").alias("appended")), "appended")
    master_append(staging, registry_path)
    outcome = delivery.files
    for counts in (staged.groupBy("batch_file").agg(F.count("*").alias("staged")), fresh,
                   divergences.groupBy("batch_file").agg(F.count("*").alias("divergences"))):
        outcome = outcome.join(counts, "batch_file", "left")
    return outcome.select(
        "batch_file", F.when(F.col("reason").isNull(), F.lit("imported")).otherwise(F.lit("rejected")).alias("status"),
        "reason", "elements", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("staged", "appended", "divergences")))


def resume_import(docs: DataFrame, registry_path: str, staging_root: str, report_dir: str) -> ImportResult:
    """Finish an import that stopped part-way (after staging, during the append or the report).

    Rerunning is the recovery: staging is rewritten, the report is written
    again under a new run id, and the append adds only the keys the registry
    still lacks, so no animal is lost or added twice.
    """
    return import_and_reconcile(docs, registry_path, staging_root, report_dir)


def reconcile_flat_batch(flat: DataFrame, registry: DataFrame) -> DataFrame:
    """Clean flat batches in (batch_file, line_no) order and reconcile them with the registry."""
    order = ["batch_file", "line_no"]
    deduped = flat.dropDuplicates(order)
    staged = _stored_with_warning(lambda invalid: clean_records(deduped, order, observation=invalid))
    return divergence_rows(staged, registry)


def stage_documents_per_file(scan: hierarchy.DocumentScan, files: DataFrame) -> DataFrame:
    """Staging rows of one run per file, computed for all files at once.

    Each file gets its own traversal, pruning and deduplication, exactly as if
    it were imported alone; ``files`` (``batch_file``) selects the runs.
    Rows carry ``batch_file``.
    """
    occ = scan.accepted_occurrences().join(files.select("batch_file"), "batch_file", "left_semi")
    flat = flat_animal_records(occ, prune_repeats(occ, per_file=True, carry=(PLACE,)))
    return clean_records(flat, ORDER, scope=("batch_file",))
