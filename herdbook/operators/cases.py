"""Cases of disagreement between deliveries and the registry: what opened each, and what settled it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from herdbook.functions.dates import parse_date
from herdbook.functions.identifiers import resolve_identifier
from herdbook.functions.text import normalize_text
from herdbook.operators.cleaning import SENTINEL_ID
from herdbook.session import materialize

SEQUENCE = ["received_at", "batch_file", "root_pos", "path"]


def statements_about(occ: DataFrame, registry: DataFrame) -> DataFrame:
    """What node occurrences with ``received_at`` say about registry rows: ``animal_id, field, *SEQUENCE, differs``.

    A node speaks about every row with its identifier and normalized name. Only stated values count: a birth date that
    parses, a sex that isn't empty. They differ from a value that the registry lacks.
    """
    said = occ.select(
        *SEQUENCE, resolve_identifier("Rgd", "Rgn").alias("identificador"), normalize_text("Nome").alias("nome"),
        F.to_date(parse_date("DataNascimento")).alias("born"), F.nullif(normalize_text("Sexo"), F.lit("")).alias("sex")
    ).where(F.col("identificador").isNotNull() & (F.col("identificador") != SENTINEL_ID))
    registered = registry.select(
        "animal_id", resolve_identifier("RGD", "RGN").alias("identificador"), normalize_text("nome").alias("nome"),
        F.to_date("dataNascimento").alias("registered_born"), normalize_text("sexo").alias("registered_sex"))
    fields = F.array(*[F.struct(F.lit(field).alias("field"), F.when(F.col(stated).isNotNull(), ~F.col(stated).eqNullSafe(
        F.col(f"registered_{stated}"))).alias("differs")) for field, stated in (("DataNascimento", "born"), ("Sexo", "sex"))])
    return (said.join(registered, ["identificador", "nome"]).select("animal_id", *SEQUENCE, F.inline(fields))
            .where(F.col("differs").isNotNull()).select("animal_id", "field", *SEQUENCE, "differs"))


def divergence_cases(statements: DataFrame) -> DataFrame:
    """``animal_id, field, case_no, opened_at, opened_by, settled_at, settled_by`` from all statements about the animals.

    A statement that differs opens a case unless one is open; one that agrees settles it. Copies of a statement count
    once. Statements are sorted over all partitions, so an animal named in a large share of them is spread over many
    ranges, which learn how the ranges before them ended. Only statements that open or settle a case are then brought
    together by animal.
    """
    about = ["animal_id", "field"]
    once = statements.groupBy(*about, *SEQUENCE[1:]).agg(F.min(F.struct("received_at", "differs")).alias("first"))
    ranged = materialize(once.select(*about, *SEQUENCE[1:], "first.*").orderBy(*about, *SEQUENCE)
                         .withColumn("_range", F.spark_partition_id()), "statements")
    earlier = Window.partitionBy(about).orderBy("_range")
    before = ranged.groupBy(*about, "_range").agg(F.max_by("differs", F.struct(*SEQUENCE)).alias("_last")).select(
        *about, "_range", F.lag("_last").over(earlier).alias("_before"))
    rows = Window.partitionBy("_range", *about).orderBy(*SEQUENCE)
    previous = F.coalesce(F.lag("differs").over(rows), "_before", F.lit(False))
    changes = ranged.join(before, [*about, "_range"]).withColumn("_previous", previous).where("differs <> _previous")
    by_animal = Window.partitionBy(about).orderBy(*SEQUENCE)
    return changes.select(
        *about, ((F.row_number().over(by_animal) + 1) / 2).cast("int").alias("case_no"), "differs",
        F.col("received_at").alias("opened_at"), F.col("batch_file").alias("opened_by"),
        F.lead("received_at").over(by_animal).alias("settled_at"), F.lead("batch_file").over(by_animal).alias("settled_by"),
    ).where("differs").drop("differs")
