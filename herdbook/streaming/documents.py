"""Streaming import, registration counts and divergence alerts over arriving documents.

Each stream reads the document table's files as they land, keeps its
progress in a checkpoint folder, and writes with exactly-once effect: every
micro-batch writes to a folder named by its id, so a restarted query rewrites
a batch rather than repeating it.

Documents may arrive in any order and at any delay, so no watermark decides
what still counts. Rows keep their keys, and copies of an element that arrive
in different batches are resolved by key when results are read or, for
alerts, against what earlier batches have written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.functions.dates import parse_date
from herdbook.functions.identifiers import resolve_identifier
from herdbook.functions.text import normalize_text
from herdbook.operators.cases import divergence_cases as cases_of, statements_about
from herdbook.operators.hierarchy import ORDER, scan_documents
from herdbook.operators.reconcile import date_flag, sex_flag
from herdbook.sources import schemas
from herdbook.sources.documents import MALFORMED, OBJECT, allow_repeated_keys, element_status, json_element

# An element registered more than this long before it arrived is set aside.
LATE_AFTER_DAYS = 30

# An element of a delivered file, and one registry row that it disagrees with.
ELEMENT = ["batch_file", "root_pos"]
ALERT = [*ELEMENT, "animal_id"]
ALERT_SCHEMA = ("batch_file string, root_pos bigint, identificador string, nome string, animal_id bigint, "
                "date_flag int, sex_flag int")

IMPORT_COLUMNS = ["visit_key", "batch_file", "root_pos", "path", "received_at", "RGN", "RGD", "nome", "sexo",
                  "dataNascimento", "paiId", "maeId"]


def stream_path(path: str) -> str:
    """File stream sources watch folders; a single file is watched through a one-file pattern."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_document_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The document table as a stream of its files."""
    reader = spark.readStream.schema(schemas.PEDIGREE_DOCS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


def _run_batches(stream: DataFrame, checkpoint: str, write):
    """Process every file available now; ``write(batch, batch_id)`` must be repeatable."""
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


# ---------------------------------------------------------------------------------------------
# Continuous import: first-seen copy of each animal.

def first_seen(rows: DataFrame) -> DataFrame:
    """One row per visit_key: the first by (received_at, batch_file, root_pos, path)."""
    order = ["received_at", *ORDER]
    payload = [c for c in IMPORT_COLUMNS if c not in ("visit_key", *order)]
    best = rows.groupBy("visit_key").agg(F.min(F.struct(*order, *payload)).alias("_b"))
    return best.select("visit_key", *[F.col(f"_b.{c}").alias(c) for c in order + payload])


def _import_batch(batch: DataFrame, batch_id: int, results: str, quarantine: str) -> None:
    scan = scan_documents(batch, carry=("received_at",))
    malformed = scan.elements.where(F.col("status") == MALFORMED).select(*ELEMENT)
    bad = batch.join(malformed, ELEMENT, "left_semi").select(*ELEMENT, "received_at", "doc")
    bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
    rows = scan.occurrences.select("visit_key", *ORDER, "received_at", F.col("Rgn").alias("RGN"),
                                   F.nullif(F.col("Rgd"), F.lit("")).alias("RGD"), F.col("Nome").alias("nome"),
                                   F.col("Sexo").alias("sexo"), F.col("DataNascimento").alias("dataNascimento"),
                                   "paiId", "maeId")
    first_seen(rows).write.mode("overwrite").parquet(f"{results}/batch={batch_id}")


def start_document_import(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None):
    """Start the continuous import; returns the streaming query.

    Each micro-batch appends the first-seen copies of its animals to
    ``<out_dir>/results`` and its malformed elements to ``<out_dir>/quarantine``.
    """
    return _run_batches(read_document_stream(spark, source, files_per_batch), f"{out_dir}/checkpoint",
                        lambda b, i: _import_batch(b, i, f"{out_dir}/results", f"{out_dir}/quarantine"))


def imported_animals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The import's result so far: one row per animal, its first-seen copy."""
    rows = spark.read.parquet(f"{out_dir}/results").drop("batch")
    return first_seen(rows).select(*IMPORT_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Registrations per day, with late arrivals set aside.

def _with_lateness(docs: DataFrame) -> DataFrame:
    allow_repeated_keys(docs.sparkSession)
    objects = docs.where(element_status(json_element(F.col("doc"))) == OBJECT)
    late_by = F.expr("timestampdiff(MICROSECOND, registered_at, received_at)")
    late = F.col("registered_at").isNull() | (late_by > F.lit(LATE_AFTER_DAYS * 86_400 * 1_000_000))
    return objects.select(*ELEMENT, "registered_at", "received_at", late.alias("late"),
                          F.floor(late_by / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))


def start_registration_counts(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None):
    """Start sorting elements into on-time and late ones; returns the streaming query.

    Each micro-batch adds its elements, without their documents, to
    ``<out_dir>/registrations``, kept apart by ``late``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        elements = _with_lateness(batch).dropDuplicates(ELEMENT)
        elements.write.mode("overwrite").partitionBy("late").parquet(f"{out_dir}/registrations/batch={batch_id}")

    return _run_batches(read_document_stream(spark, source, files_per_batch), f"{out_dir}/checkpoint", write)


def _registrations(spark: SparkSession, out_dir: str, late: bool) -> DataFrame:
    schema = ("batch_file string, root_pos bigint, registered_at timestamp_ntz, received_at timestamp_ntz, "
              "delay_seconds bigint, batch bigint, late boolean")
    rows = spark.read.schema(schema).parquet(f"{out_dir}/registrations")
    return rows.where(F.col("late") == late).drop("batch", "late").dropDuplicates(ELEMENT)


def registration_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """On-time elements per day of registration, over everything that has arrived."""
    return (_registrations(spark, out_dir, late=False).groupBy(F.to_date("registered_at").alias("day"))
            .agg(F.count("*").cast("bigint").alias("documents")))


def late_registrations(spark: SparkSession, out_dir: str) -> DataFrame:
    """Elements that arrived too late to be counted, with their delay."""
    return _registrations(spark, out_dir, late=True)


# ---------------------------------------------------------------------------------------------
# Divergence alerts for arriving top-level animals.

def root_candidates(stream: DataFrame) -> DataFrame:
    """Identified, dated top-level animals of object elements, with normalized name and sex."""
    allow_repeated_keys(stream.sparkSession)
    node = json_element(F.col("doc"))

    def text(key):
        return F.try_variant_get(node, f"$.{key}", "string")

    rows = stream.select("batch_file", "root_pos",
                         resolve_identifier(text("Rgd"), text("Rgn")).alias("identificador"),
                         normalize_text(text("Nome")).alias("nome"), normalize_text(text("Sexo")).alias("sexo"),
                         parse_date(text("DataNascimento")).alias("born"),
                         element_status(node).alias("_status"))
    return rows.where((F.col("_status") == OBJECT) & F.col("identificador").isNotNull()
                      & (F.col("identificador") != F.lit("nan")) & F.col("born").isNotNull()).drop("_status")


def divergence_alerts(candidates: DataFrame, registry: DataFrame) -> DataFrame:
    """Stream-static join with the registry on (identifier, normalized name); keep disagreeing pairs."""
    reg = registry.select("animal_id", resolve_identifier("RGD", "RGN").alias("identificador"),
                          normalize_text("nome").alias("nome"), F.col("dataNascimento").alias("reg_born"),
                          normalize_text("sexo").alias("reg_sexo"))
    pairs = candidates.join(reg, ["identificador", "nome"])
    flagged = pairs.select("batch_file", "root_pos", "identificador", "nome", "animal_id",
                           date_flag(F.col("born"), F.col("reg_born")).alias("date_flag"),
                           sex_flag(F.col("sexo"), F.col("reg_sexo")).alias("sex_flag"))
    return flagged.where((F.col("date_flag") == 1) | (F.col("sex_flag") == 1))


def start_divergence_alerts(spark: SparkSession, source: str, registry: DataFrame, out_dir: str,
                            files_per_batch: int | None = None):
    """Start the alert stream; each micro-batch adds to ``<out_dir>/alerts`` what no earlier one has alerted."""
    def write(batch: DataFrame, batch_id: int) -> None:
        found = divergence_alerts(root_candidates(batch), registry).dropDuplicates(ALERT)
        if batch_id:
            earlier = alerts(batch.sparkSession, out_dir, before=batch_id)
            found = found.join(earlier.select(*ALERT), ALERT, "left_anti")
        found.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")

    return _run_batches(read_document_stream(spark, source, files_per_batch), f"{out_dir}/checkpoint", write)


def alerts(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """All alerts so far, or those of the micro-batches before the given one."""
    rows = spark.read.schema(ALERT_SCHEMA + ", batch bigint").parquet(f"{out_dir}/alerts")
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


# ---------------------------------------------------------------------------------------------
# Cases of disagreement with the registry.

CASE_SCHEMA = ("animal_id bigint, field string, case_no int, opened_at timestamp_ntz, opened_by string, "
               "settled_at timestamp_ntz, settled_by string, batch bigint")
STATEMENT_SCHEMA = ("animal_id bigint, field string, received_at timestamp_ntz, batch_file string, root_pos bigint, "
                    "path string, differs boolean, batch bigint")


def start_divergence_cases(spark: SparkSession, source: str, registry: DataFrame, out_dir: str,
                           files_per_batch: int | None = None):
    """Start keeping cases up to date; returns the streaming query.

    Each micro-batch adds what its documents state about registered animals to ``<out_dir>/statements``, and writes the
    cases of these animals anew to ``<out_dir>/cases``. Earlier documents aren't read again, only the short statements
    about the same animals, which must be there because documents may arrive in any order.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = statements_about(scan_documents(batch, carry=("received_at",)).occurrences, registry)
        new.write.mode("overwrite").parquet(f"{out_dir}/statements/batch={batch_id}")
        known = session.read.schema(STATEMENT_SCHEMA).parquet(f"{out_dir}/statements").where(F.col("batch") <= batch_id)
        touched = known.where(F.col("batch") == batch_id).select("animal_id").distinct()
        found = cases_of(known.join(touched, "animal_id", "left_semi").drop("batch"))
        found.write.mode("overwrite").parquet(f"{out_dir}/cases/batch={batch_id}")

    return _run_batches(read_document_stream(spark, source, files_per_batch), f"{out_dir}/checkpoint", write)


def divergence_cases(spark: SparkSession, out_dir: str) -> DataFrame:
    """All cases so far: those that the latest micro-batch about each animal has written."""
    rows = spark.read.schema(CASE_SCHEMA).parquet(f"{out_dir}/cases")
    latest = rows.groupBy("animal_id").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["animal_id", "batch"]).select(*[c.split()[0] for c in CASE_SCHEMA.split(", ")[:-1]])
