"""Inbreeding coefficients from the whole recorded pedigree.

An animal's inbreeding is half its parents' relationship, which is the sum, over the ancestors they share, of
(share of the father's genes from the ancestor) x (share of the mother's) x (variance that arose with the ancestor).
So each parent needs one row per ancestor, as in an ancestor table, and pairs of animals never have to be listed.
Animals are settled generation by generation, each from its parents' finished rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdbook.functions.identifiers import resolve_identifier
from herdbook.functions.text import empty_to_null, normalize_text
from herdbook.operators.graph import longest_chains
from herdbook.session import discard, materialize


def recorded_parents(registry: DataFrame) -> DataFrame:
    """``animal, father, mother, born`` per non-empty identifier, from its registry row with the smallest id."""
    rows = registry.select(empty_to_null(resolve_identifier("RGD", "RGN")).alias("animal"), F.struct(
        "animal_id", empty_to_null("paiId").alias("father"), empty_to_null("maeId").alias("mother"), F.to_date("dataNascimento").alias("born")).alias("row"))
    return (rows.where(F.col("animal").isNotNull()).groupBy("animal").agg(F.min("row").alias("row"))
            .select("animal", "row.father", "row.mother", "row.born"))


@dataclass
class GeneShares:
    """Where animals' genes come from: the outcome of :func:`gene_shares`."""

    #: ``animal, father, mother`` of every registered animal.
    animals: DataFrame
    #: ``animal, inbreeding`` of animals with a known parent.
    coefficients: DataFrame
    #: ``animal`` that is its own ancestor, or has such an ancestor.
    endless: DataFrame
    #: ``animal, ancestor, share, variance`` of the animals asked for.
    shares: DataFrame


def gene_shares(registry: DataFrame, wanted: DataFrame | None = None) -> GeneShares:
    """Settle the registered pedigree generation by generation, and keep the gene shares of the ``wanted(animal)``.

    A parent's rows are written once for each generation that has children of it, in order of these, so every generation
    reads only what it needs.
    """
    animals = materialize(recorded_parents(registry), "parents")
    links = animals.select("animal", F.explode(F.array(
        F.struct(F.lit("father").alias("side"), F.col("father").alias("parent")),
        F.struct(F.lit("mother").alias("side"), F.col("mother").alias("parent")))).alias("link")).select("animal", "link.*")
    links = links.where(F.col("parent").isNotNull())
    depths, endless = longest_chains(links.select(F.col("animal").alias("child"), "parent").distinct())
    endless = endless.select(F.col("child").alias("animal")).distinct()
    links = materialize(links.join(depths.withColumnRenamed("node", "animal"), "animal").sortWithinPartitions("depth"), "links")
    uses = links.select(F.col("parent").alias("animal"), F.col("depth").alias("use"))
    if wanted is not None:
        uses = uses.unionByName(wanted.select("animal", F.lit(0).alias("use")).join(endless, "animal", "left_anti"))
    uses = materialize(uses.distinct(), "uses")

    def written(rows: DataFrame) -> DataFrame:
        return materialize(rows.join(uses, "animal").sortWithinPartitions("use"), "shares")

    # Per animal and ancestor (itself included): the share of its genes from there, the variance that arose with that
    # ancestor, and the ancestor's own inbreeding.
    founders = uses.select("animal").distinct().join(links, "animal", "left_anti")
    shares = written(founders.select("animal", F.col("animal").alias("ancestor"), F.lit(1.0).alias("share"),
                                     F.lit(1.0).alias("variance"), F.lit(0.0).alias("inbreeding")))
    coefficients = animals.select("animal", F.lit(0.0).alias("inbreeding")).limit(0)
    deepest = links.agg(F.max("depth")).first()[0] or 0
    for depth in range(1, deepest + 1):
        due = links.where(F.col("depth") == depth).select(F.col("animal").alias("child"), "side", "parent")
        handed = due.join(shares.where(F.col("use") == depth), F.col("parent") == F.col("animal"))

        def through(side: str):
            return F.sum(F.when(F.col("side") == side, F.col("share")).otherwise(0.0))

        # A known parent hands on less new variance than an unknown one, and an inbred parent less still.
        less = F.when(F.col("ancestor") == F.col("parent"), (1 + F.col("inbreeding")) / 4).otherwise(0.0)
        inherited = materialize(handed.groupBy(F.col("child").alias("animal"), "ancestor").agg(
            through("father").alias("by_father"), through("mother").alias("by_mother"), F.sum(less).alias("less"),
            F.max("variance").alias("variance"), F.max("inbreeding").alias("inbreeding")), "inherited")
        own = materialize(inherited.groupBy("animal").agg(
            (F.sum(F.col("by_father") * F.col("by_mother") * F.col("variance")) / 2).alias("inbreeding"),
            (1 - F.sum("less")).alias("variance")), "coefficients")
        coefficients = coefficients.unionByName(own.select("animal", "inbreeding"))
        itself = own.select("animal", F.col("animal").alias("ancestor"), F.lit(1.0).alias("share"), "variance", "inbreeding")
        passed_on = inherited.select("animal", "ancestor", ((F.col("by_father") + F.col("by_mother")) / 2).alias("share"),
                                     "variance", "inbreeding")
        shares = shares.unionByName(written(passed_on.unionByName(itself)))
        discard(inherited)
    return GeneShares(animals, coefficients, endless,
                      shares.where(F.col("use") == 0).select("animal", "ancestor", "share", "variance"))


def inbreeding_coefficients(registry: DataFrame) -> DataFrame:
    """``identificador, inbreeding`` of every registered animal.

    An unknown parent is unrelated to everyone, which gives 0. The value is null when the animal or one of its
    ancestors is its own ancestor.
    """
    settled = gene_shares(registry)
    unknown = settled.endless.withColumn("inbreeding", F.lit(None).cast("double"))
    known = settled.coefficients.unionByName(unknown).withColumn("linked", F.lit(True))
    return settled.animals.join(known, "animal", "left").select(
        F.col("animal").alias("identificador"),
        F.when(F.col("linked").isNull(), F.lit(0.0)).otherwise(F.col("inbreeding")).alias("inbreeding"))


def mating_forecast(registry: DataFrame, sires: DataFrame) -> DataFrame:
    """``identificador, sire_id, inbreeding``: what the offspring of every female and each of the ``sires(sire_id)`` would have.

    ``sires`` is a short list; every female gets a row for each of them, except for herself. An animal's sex is that of
    its registry row with the smallest id. The value is null when either animal, or one of their ancestors, is its own
    ancestor.
    """
    sires = materialize(sires.select("sire_id").distinct(), "sires")
    sexes = registry.groupBy(empty_to_null(resolve_identifier("RGD", "RGN")).alias("animal")).agg(
        F.min_by(normalize_text("sexo"), "animal_id").alias("sex"))
    females = materialize(sexes.where((F.col("sex") == "F") & F.col("animal").isNotNull()).select("animal"), "females")
    wanted = females.unionByName(sires.select(F.col("sire_id").alias("animal")))
    settled = gene_shares(registry, wanted)
    shares, endless = settled.shares, settled.endless

    by_sire = shares.join(F.broadcast(sires), F.col("animal") == F.col("sire_id")).select(
        "sire_id", "ancestor", F.col("share").alias("sire_share"))
    related = (shares.join(by_sire, "ancestor").groupBy("animal", "sire_id")
               .agg((F.sum(F.col("share") * F.col("sire_share") * F.col("variance")) / 2).alias("related")))
    circular = endless.withColumn("circular", F.lit(True))
    known_sires = sires.join(circular.withColumnsRenamed({"animal": "sire_id", "circular": "sire_circular"}), "sire_id", "left")
    pairs = females.join(circular, "animal", "left").crossJoin(F.broadcast(known_sires)).where("animal <> sire_id")
    return pairs.join(related, ["animal", "sire_id"], "left").select(
        F.col("animal").alias("identificador"), "sire_id", F.when(
            F.col("circular").isNull() & F.col("sire_circular").isNull(), F.coalesce("related", F.lit(0.0))).alias("inbreeding"))
