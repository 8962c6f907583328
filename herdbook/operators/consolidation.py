"""One record per animal from every source that mentions it, under any of its registrations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdbook.functions.dates import parse_date
from herdbook.functions.text import empty_to_null, normalize_text
from herdbook.operators.cleaning import SENTINEL_ID
from herdbook.operators.graph import connected_components
from herdbook.session import materialize


def _identifiers(rgn: str, rgd: str) -> Column:
    return F.filter(F.array(rgd, rgn), lambda x: x.isNotNull() & ~x.isin("", SENTINEL_ID)).alias("ids")


def _animal_keys(said: DataFrame) -> DataFrame:
    """``node, animal_key``: each identifier with the smallest of those that ``said(ids)`` gives the same animal."""
    same = connected_components(said.select(F.col("ids")[0].alias("a"), F.element_at("ids", -1).alias("b")))
    return materialize(same.withColumnRenamed("component", "animal_key"), "animal-keys")


def _statements(rows: DataFrame, rgn: str, rgd: str, name: str, sex: str, birth: Column, animal_id: Column) -> DataFrame:
    return rows.select(_identifiers(rgn, rgd), empty_to_null(normalize_text(name)).alias("nome"),
                       empty_to_null(normalize_text(sex)).alias("sexo"), birth.alias("dataNascimento"),
                       animal_id.alias("animal_id")).where(F.size("ids") > 0)


def consolidate_animals(occurrences: DataFrame, flat: DataFrame, registry: DataFrame) -> DataFrame:
    """Merge records that share an identifier, directly or through other records, into one row per animal.

    Returns ``animal_key`` (the smallest identifier), ``identifiers``, ``records``, ``registry_ids`` and the most
    frequent known ``nome``, ``sexo`` and ``dataNascimento``, the smallest of equally frequent ones. Equal statements
    are counted before they are joined, so an animal that a large share of all records names stays a few rows.
    """
    no_id = F.lit(None).cast("bigint")
    said = reduce(DataFrame.unionByName, [
        _statements(occurrences, "Rgn", "Rgd", "Nome", "Sexo", F.to_date(parse_date("DataNascimento")), no_id),
        _statements(flat.dropDuplicates(["batch_file", "line_no"]), "RGN", "RGD", "nome", "sexo",
                    F.to_date(parse_date("dataNascimento")), no_id),
        _statements(registry, "RGN", "RGD", "nome", "sexo", F.to_date("dataNascimento"), F.col("animal_id"))])
    fields = ["nome", "sexo", "dataNascimento"]
    said = materialize(said.groupBy("ids", *fields, "animal_id").agg(F.count("*").alias("times")), "statements")

    same = _animal_keys(said)
    keyed = materialize(said.join(same, said.ids[0] == same.node).select("animal_key", *fields, "animal_id", "times"), "keyed")

    identifiers = same.groupBy("animal_key").agg(F.sort_array(F.collect_list("node")).alias("identifiers"))
    totals = keyed.groupBy("animal_key").agg(F.sum("times").alias("records"),
                                             F.sort_array(F.collect_list("animal_id")).alias("registry_ids"))
    result = identifiers.join(totals, "animal_key")
    for field in fields:
        counts = keyed.where(F.col(field).isNotNull()).groupBy("animal_key", field).agg(F.sum("times").alias("times"))
        best = counts.groupBy("animal_key").agg(F.min(F.struct(-F.col("times"), field))[field].alias(field))
        result = result.join(best, "animal_key", "left")
    return result


def consolidate_pedigree(occurrences: DataFrame, flat: DataFrame, registry: DataFrame) -> DataFrame:
    """One father and one mother per animal, from all records of it: ``animal_key, father_key, mother_key, fathers, mothers``.

    Animals are those of :func:`consolidate_animals`. Each gets the parent that most of its records name, under any of the
    parent's registrations; of equally frequent ones the smallest. ``fathers`` and ``mothers`` count the different parents
    named. A record that names its own animal as a parent names nobody there.
    """
    flat = flat.dropDuplicates(["batch_file", "line_no"])
    said = reduce(DataFrame.unionByName, [
        rows.select(_identifiers(rgn, rgd), "paiId", "maeId").where(F.size("ids") > 0)
        for rows, rgn, rgd in ((occurrences, "Rgn", "Rgd"), (flat, "RGN", "RGD"), (registry, "RGN", "RGD"))])
    said = materialize(said.groupBy("ids", "paiId", "maeId").agg(F.count("*").alias("times")), "parent-statements")
    same = _animal_keys(said)
    animals = same.select("animal_key").distinct()
    named = F.explode(F.array(F.struct(F.lit("father").alias("side"), F.col("paiId").alias("parent")),
                              F.struct(F.lit("mother").alias("side"), F.col("maeId").alias("parent")))).alias("named")
    named = said.join(same, said.ids[0] == same.node).select("animal_key", "times", named).select("animal_key", "times", "named.*")
    # Counted first, so that a popular sire is looked up once per offspring and not once per record.
    named = (named.where(F.col("parent").isNotNull() & ~F.col("parent").isin("", SENTINEL_ID))
             .groupBy("animal_key", "side", "parent").agg(F.sum("times").alias("times")))
    keys = same.select(F.col("node").alias("parent"), F.col("animal_key").alias("parent_key"))
    named = named.join(keys, "parent", "left").withColumn("parent_key", F.coalesce("parent_key", "parent"))
    counts = (named.where(F.col("parent_key") != F.col("animal_key")).groupBy("animal_key", "side", "parent_key")
              .agg(F.sum("times").alias("times")))

    def of(side: str, value: Column) -> Column:
        return F.when(F.col("side") == side, value)

    first = F.struct(-F.col("times"), "parent_key")
    chosen = counts.groupBy("animal_key").agg(
        F.min(of("father", first))["parent_key"].alias("father_key"), F.min(of("mother", first))["parent_key"].alias("mother_key"),
        F.count(of("father", F.lit(1))).alias("fathers"), F.count(of("mother", F.lit(1))).alias("mothers"))
    return animals.join(chosen, "animal_key", "left").fillna(0, subset=["fathers", "mothers"])
