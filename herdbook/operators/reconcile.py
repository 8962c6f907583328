"""Reconciling staged animals with the master registry.

Both sides are keyed by (identifier, normalized name): the registry's
identifier is its RGD when non-empty, else its RGN. A renamed animal is a new
animal. A key held by several registry rows pairs with each of them. Birth
dates are compared by calendar day and sexes after normalization; a missing
value against a present one is a divergence, two missing values agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdbook.functions.identifiers import resolve_identifier
from herdbook.functions.text import normalize_text
from herdbook.sources.schemas import DIVERGENCE_COLUMNS

KEY = ["identificador", "nome"]

# Names of the compared fields as divergence labels, in label order, and the
# separator between them.
DATE_FIELD = "DataNascimento"
SEX_FIELD = "Sexo"
LABEL_SEPARATOR = "; "


def database_scan(registry: DataFrame) -> DataFrame:
    """The registry with its match key and compared values derived.

    ``animal_id, identificador, nome, sexo, dataNascimento (date), paiId, maeId``.
    """
    return registry.select(
        "animal_id",
        resolve_identifier("RGD", "RGN").alias("identificador"),
        normalize_text("nome").alias("nome"),
        normalize_text("sexo").alias("sexo"),
        F.to_date("dataNascimento").alias("dataNascimento"),
        "paiId", "maeId")


def _registry_side(registry: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return registry.select(
        "animal_id", *(c for c in extra if c != "animal_id"),
        resolve_identifier("RGD", "RGN").alias("identificador"),
        normalize_text("nome").alias("nome"),
        F.col("dataNascimento").alias("dataNascimento_registry"),
        normalize_text("sexo").alias("sexo_registry"))


def new_records(staged: DataFrame, registry: DataFrame) -> DataFrame:
    """Staged rows whose key no registry row holds (null identifiers never match)."""
    keys = _registry_side(registry).select(*KEY)
    return staged.join(keys, KEY, "left_anti")


def match_records(staged: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per (staged row, registry row) with equal keys."""
    right = _registry_side(registry)
    left = staged.select(*KEY, F.col("dataNascimento").alias("dataNascimento_import"),
                         F.col("sexo").alias("sexo_import"))
    return left.join(right, KEY).select(
        *KEY, "animal_id", "dataNascimento_import", "dataNascimento_registry", "sexo_import", "sexo_registry")


def date_flag(imported, registered):
    same = F.to_date(imported) == F.to_date(registered)
    both_null = imported.isNull() & registered.isNull()
    return F.when(F.coalesce(same, F.lit(False)) | both_null, F.lit(0)).otherwise(F.lit(1))


def sex_flag(imported, registered):
    return F.when(imported.eqNullSafe(registered), F.lit(0)).otherwise(F.lit(1))


def detect_divergences(pairs: DataFrame) -> DataFrame:
    """Flag date and sex mismatches of matched pairs, keeping pairs with either flag."""
    flagged = pairs.withColumns({
        "date_flag": date_flag(F.col("dataNascimento_import"), F.col("dataNascimento_registry")),
        "sex_flag": sex_flag(F.col("sexo_import"), F.col("sexo_registry")),
    })
    return flagged.where((F.col("date_flag") == 1) | (F.col("sex_flag") == 1))


def divergent_fields_label(date_flag_col, sex_flag_col):
    """'DataNascimento; Sexo', 'DataNascimento' or 'Sexo' from the two flags."""
    return F.concat_ws(LABEL_SEPARATOR, F.when(date_flag_col == 1, F.lit(DATE_FIELD)),
                       F.when(sex_flag_col == 1, F.lit(SEX_FIELD)))


def divergent_fields(divergences: DataFrame) -> DataFrame:
    return divergences.withColumn("CamposDivergentes",
                                  divergent_fields_label(F.col("date_flag"), F.col("sex_flag")))


def divergence_rows(staged: DataFrame, registry: DataFrame, extra: tuple[str, ...] = (),
                    registry_extra: tuple[str, ...] = ()) -> DataFrame:
    """The reconciliation result: both sides' dates and sexes, the two flags and the label.

    ``extra`` names staged columns (such as ``batch_file``) to carry along;
    ``registry_extra`` names registry columns to carry.
    """
    right = _registry_side(registry, registry_extra)
    left = staged.select(*KEY, *extra, F.col("dataNascimento").alias("dataNascimento_import"),
                         F.col("sexo").alias("sexo_import"))
    pairs = left.join(right, KEY)
    flagged = detect_divergences(pairs)
    return flagged.select(
        F.col("identificador").alias("Identificador"),
        "nome",
        F.to_date("dataNascimento_registry").alias("DataNascimento_Banco"),
        F.col("sexo_registry").alias("Sexo_Banco"),
        F.to_date("dataNascimento_import").alias("DataNascimento_Importacao"),
        F.col("sexo_import").alias("Sexo_Importacao"),
        F.col("date_flag").alias("Divergencia_DataNascimento"),
        F.col("sex_flag").alias("Divergencia_Sexo"),
        divergent_fields_label(F.col("date_flag"), F.col("sex_flag")).alias("CamposDivergentes"),
        *extra, *registry_extra)
