"""Fault injection jobs: plant known errors, write them back as JSON, and measure detection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.operators import perturb, reconcile
from herdbook.plans import importer
from herdbook.session import materialize, new_run_id, shared_dir
from herdbook.sources import sinks, tables
from herdbook.operators.scalars import with_scalars

log = logging.getLogger(__name__)


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.pedigree_docs(spark, tables_dir)


def _out_dir(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/jobs/{name}-{new_run_id()}"


def perturb_dates(spark: SparkSession, tables_dir: str, seed: int = 0, rate: float = perturb.DATE_RATE) -> DataFrame:
    """Seeded two-year shift of top-level birth dates."""
    return perturb.perturb_dates(_docs(spark, tables_dir), seed, rate)


def perturb_category(spark: SparkSession, tables_dir: str, seed: int = 0, rate: float = perturb.SEX_RATE) -> DataFrame:
    """Seeded swap of top-level sex values."""
    return perturb.perturb_category(_docs(spark, tables_dir), seed, rate)


def perturbation_audit(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Counts of planted changes and the date values that could not be moved."""
    return perturb.perturbation_audit(_docs(spark, tables_dir), seed)


def write_injected(docs: DataFrame, out_dir: str, seed: int = 0) -> DataFrame:
    """Inject divergences into ``docs``, write them as JSON lines and log the counts.

    Returns the altered elements (read back from a written copy, so that the
    counts and the output come from one computation).
    """
    altered = materialize(perturb.inject_divergences(docs, seed), "injected")
    sinks.write_json_lines(altered, out_dir, doc_as_text=True)
    counts = altered.agg(F.count_if("date_changed").alias("dates"), F.count_if("sex_changed").alias("sexes"),
                         F.count_if("date_failed").alias("failed")).first()
    log.info("changed dates: %d, changed sexes: %d, failed dates: %d", counts["dates"], counts["sexes"],
             counts["failed"])
    return altered


def inject_divergences(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Seeded fault injection written back as JSON lines, with per-element change flags."""
    return write_injected(_docs(spark, tables_dir), _out_dir(spark, "inject_divergences"), seed)


def json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents as JSON lines and read them back."""
    out = _out_dir(spark, "json_sink")
    docs = _docs(spark, tables_dir).select("batch_file", "root_pos", "doc").dropDuplicates(["batch_file", "root_pos"])
    sinks.write_json_lines(docs, out)
    return sinks.read_json_lines(spark, out)


def perturbation_round_trip(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Plant errors, reconcile before and after, and count how many planted errors are reported."""
    docs = _docs(spark, tables_dir)
    registry = tables.registry_animals(spark, tables_dir)
    out = _out_dir(spark, "perturbation_round_trip")
    altered = write_injected(docs, out, seed)
    injected_docs = sinks.read_json_lines(spark, out, doc_as_text=True)
    before = reconcile.divergence_rows(importer.stored_staging(docs), registry, registry_extra=("animal_id",))
    after = reconcile.divergence_rows(importer.stored_staging(injected_docs), registry, registry_extra=("animal_id",))
    key = ["Identificador", "nome", "animal_id"]
    pairs = after.select(*key, F.col("Divergencia_DataNascimento").alias("d_after"),
                         F.col("Divergencia_Sexo").alias("s_after")).join(
        before.select(*key, F.col("Divergencia_DataNascimento").alias("d_before"),
                      F.col("Divergencia_Sexo").alias("s_before")), key, "left")
    detected = pairs.agg(
        F.count_if((F.col("d_after") == 1) & ~F.coalesce(F.col("d_before") == 1, F.lit(False))).alias("date"),
        F.count_if((F.col("s_after") == 1) & ~F.coalesce(F.col("s_before") == 1, F.lit(False))).alias("sex"))
    injected = altered.agg(F.count_if("date_changed").alias("date_injected"),
                           F.count_if("sex_changed").alias("sex_injected"))
    both = with_scalars(detected, injected)
    rows = both.select(F.inline(F.array(
        F.struct(F.lit(perturb.DATE_KEY).alias("field"), F.col("date_injected").alias("injected"),
                 F.col("date").alias("detected")),
        F.struct(F.lit(perturb.SEX_KEY).alias("field"), F.col("sex_injected").alias("injected"),
                 F.col("sex").alias("detected")))))
    return rows.select("field", F.col("injected").cast("bigint"), F.col("detected").cast("bigint"),
                       (F.col("injected") - F.col("detected")).cast("bigint").alias("masked"))
