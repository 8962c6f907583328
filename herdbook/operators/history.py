"""Versions of each animal's name, sex and birth date, in the order in which deliveries stated them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from herdbook.functions.dates import parse_date
from herdbook.functions.identifiers import resolve_identifier
from herdbook.functions.text import normalize_text
from herdbook.operators.cleaning import SENTINEL_ID
from herdbook.session import materialize

STATED = ["nome", "sexo", "dataNascimento"]
SEQUENCE = ["received_at", "batch_file", "root_pos", "path"]


def stated_values(occ: DataFrame) -> DataFrame:
    """What each identified node says about its animal; missing, empty and invalid values are null."""
    return occ.select(
        resolve_identifier("Rgd", "Rgn").alias("identificador"), *SEQUENCE,
        F.nullif(normalize_text("Nome"), F.lit("")).alias("nome"), F.nullif(normalize_text("Sexo"), F.lit("")).alias("sexo"),
        F.to_date(parse_date("DataNascimento")).alias("dataNascimento"),
    ).where(F.col("identificador").isNotNull() & ~F.col("identificador").isin("", SENTINEL_ID))


def animal_versions(occ: DataFrame) -> DataFrame:
    """One row per version: ``identificador, version, nome, sexo, dataNascimento, valid_from, valid_to, batch_file``.

    ``occ`` holds node occurrences with ``received_at``. A value stays until another one is stated. Rows are sorted over
    all partitions, so a sire named in a large share of them is spread over many ranges. Each range fills in its own rows
    and gets the values stated before it from one summary row per animal and range. Only rows that begin a version are
    then brought together by animal.
    """
    ranged = materialize(stated_values(occ).orderBy("identificador", *SEQUENCE)
                         .withColumn("_range", F.spark_partition_id()), "stated-values")
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*SEQUENCE))).alias(c) for c in STATED]
    earlier = Window.partitionBy("identificador").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("identificador", "_range").agg(*last)
              .select("identificador", "_range", F.count("*").over(earlier).alias("_ranges_before"),
                      *[F.last(c, ignorenulls=True).over(earlier).alias(f"_{c}") for c in STATED])
              .where("_ranges_before > 0"))
    rows = Window.partitionBy("_range", "identificador").orderBy(*SEQUENCE)
    so_far, until = (rows.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    filled = ranged.join(before, ["identificador", "_range"], "left").select(
        "identificador", *SEQUENCE,
        (F.col("_ranges_before").isNull() & (F.row_number().over(rows) == 1)).alias("_first"),
        *[F.coalesce(F.last(c, ignorenulls=True).over(so_far), f"_{c}").alias(c) for c in STATED],
        F.struct(*[F.coalesce(F.last(c, ignorenulls=True).over(until), f"_{c}").alias(c) for c in STATED]).alias("_previous"))
    begins = filled.where(F.col("_first") | ~F.struct(*STATED).eqNullSafe(F.col("_previous")))
    versions = Window.partitionBy("identificador").orderBy(*SEQUENCE)
    return begins.select(
        "identificador", F.row_number().over(versions).alias("version"), *STATED, F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(versions).alias("valid_to"), "batch_file")


def latest_states(questions: DataFrame, states: DataFrame, key: str, at: str) -> DataFrame:
    """Each question with ``state``: the greatest of its ``key``'s states that isn't later than the question.

    ``questions`` and ``states`` have the columns ``key`` and ``at``; ``states`` also has ``state``, whose values must grow
    with time. A question with a null time, or before the first state, gets null. Both tables are sorted together over all
    partitions, so a key with any number of questions is spread over many ranges. Each range answers from its own states
    and, for its first questions, from one summary row per key and range before it.
    """
    question = F.struct(*[c for c in questions.columns if c not in (key, at)]).alias("_question")
    both = states.select(key, at, "state").unionByName(questions.select(key, at, question), allowMissingColumns=True)
    order = [key, at, F.col("_question").isNotNull()]
    ranged = materialize(both.orderBy(*order).withColumn("_range", F.spark_partition_id()), "questions-and-states")
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy(key, "_range").agg(F.max("state").alias("state"))
              .select(key, "_range", F.max("state").over(earlier).alias("_before")).where(F.col("_before").isNotNull()))
    so_far = Window.partitionBy("_range", key).orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, 0)
    answered = ranged.withColumn("state", F.max("state").over(so_far)).where(F.col("_question").isNotNull())
    return answered.join(before, [key, "_range"], "left").select(
        key, at, "_question.*", F.coalesce("state", "_before").alias("state"))


def states_at_registration(occ: DataFrame) -> DataFrame:
    """What deliveries had said about each parent of a registered animal when the animal was registered.

    ``occ`` holds node occurrences with ``received_at`` and ``registered_at``. One row per document and parent that its
    top-level animal names: ``batch_file, root_pos, link, parent_id``, and ``version, nome, sexo, dataNascimento`` of the
    parent's latest version by then, null if there was none or the registration has no time.
    """
    named = F.explode(F.array(*[F.struct(F.lit(link).alias("link"), F.col(parent).alias("parent_id"))
                                for link, parent in (("Pai", "paiId"), ("Mae", "maeId"))])).alias("named")
    questions = (occ.where(F.col("depth") == 0).select("batch_file", "root_pos", F.col("registered_at").alias("at"), named)
                 .select("batch_file", "root_pos", "at", "named.*")
                 .where(F.col("parent_id").isNotNull() & ~F.col("parent_id").isin("", SENTINEL_ID)))
    states = animal_versions(occ).select(F.col("identificador").alias("parent_id"), F.col("valid_from").alias("at"),
                                         F.struct("version", *STATED).alias("state"))
    return latest_states(questions, states, "parent_id", "at").select("batch_file", "root_pos", "link", "parent_id", "state.*")
