"""What the import did with every delivered element, for the associations that sent them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdbook.functions.dates import parse_date
from herdbook.functions.identifiers import resolve_identifier
from herdbook.operators.cleaning import SENTINEL_ID, clean_records
from herdbook.operators.hierarchy import ORDER, PLACE, DocumentScan, flat_animal_records, prune_repeats
from herdbook.operators.reconcile import divergence_rows, new_records
from herdbook.session import materialize
from herdbook.sources.documents import OBJECT

ELEMENT = ["batch_file", "root_pos"]


def element_outcomes(scan: DocumentScan, registry: DataFrame, manifest: DataFrame) -> DataFrame:
    """``batch_file, root_pos, association, identificador, outcome``: one row per delivered element.

    The outcome is the first that applies: 'file_rejected', 'not_an_animal', 'repeated' (seen earlier in the run),
    'no_identifier', 'invalid_date', 'repeated' (an earlier row has its identifier and name), 'new', 'divergent' from
    the registry, or 'confirmed'. ``registry`` is the registry before the import.
    """
    occurrences = scan.accepted_occurrences()
    kept = prune_repeats(occurrences, carry=(PLACE,))
    top = F.col("path") == ""
    staged = materialize(clean_records(flat_animal_records(occurrences, kept), ORDER, keep_order=True)
                         .where(top), "staged-elements")
    divergent = divergence_rows(staged, registry, extra=tuple(ELEMENT))

    animals = scan.occurrences.where(top).select(*ELEMENT, resolve_identifier("Rgd", "Rgn").alias("identificador"),
                                                 parse_date("DataNascimento").isNotNull().alias("dated"))
    result = scan.elements.join(animals, ELEMENT, "left")
    for mark, rows in {"visited": kept.where(top), "staged": staged, "new": new_records(staged, registry),
                       "divergent": divergent}.items():
        result = result.join(rows.select(*ELEMENT).distinct().withColumn(mark, F.lit(True)), ELEMENT, "left")
    result = (result.join(scan.acceptance().select("batch_file", "file_accepted"), "batch_file")
              .join(manifest.select("batch_file", "association"), "batch_file", "left"))
    identifier = F.col("identificador")
    return result.select(
        *ELEMENT, "association", "identificador",
        F.when(~F.col("file_accepted"), "file_rejected")
        .when(F.col("status") != OBJECT, "not_an_animal")
        .when(F.col("visited").isNull(), "repeated")
        .when(identifier.isNull() | (identifier == SENTINEL_ID), "no_identifier")
        .when(~F.col("dated"), "invalid_date")
        .when(F.col("staged").isNull(), "repeated")
        .when(F.col("new"), "new")
        .when(F.col("divergent"), "divergent")
        .otherwise("confirmed").alias("outcome"))


def write_receipts(outcomes: DataFrame, folder: str) -> DataFrame:
    """Write one receipt per association under ``folder`` as JSON lines, and return all of them read back.

    Each receipt is a folder ``recipient=<association>``; elements of files that no association announced are in
    that of the null value. The rebalance splits a large receipt over several files and keeps a small one whole.
    """
    addressed = outcomes.withColumn("recipient", F.col("association"))
    addressed.hint("rebalance", "recipient").write.partitionBy("recipient").json(folder)
    return outcomes.sparkSession.read.schema(outcomes.schema).json(folder).drop("recipient")
