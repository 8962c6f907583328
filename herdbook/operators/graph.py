"""The registry's pedigree as a graph: ancestors, depth, cycles and families.

Edges run from an animal's identifier (RGD when non-empty, else RGN) to its
non-empty father and mother identifiers; registry rows that share an
identifier pool their edges. Every algorithm here is a loop of joins and
grouped aggregates whose state is written once per round, so the lineage
stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

import itertools
import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdbook.functions.identifiers import resolve_identifier
from herdbook.session import discard, materialize, materialize_observed

log = logging.getLogger(__name__)


def pedigree_edges(registry: DataFrame) -> DataFrame:
    """Distinct ``child, parent`` pairs from the registry's father and mother links."""
    ident = resolve_identifier("RGD", "RGN")
    rows = registry.select(ident.alias("child"), "paiId", "maeId").where(F.col("child").isNotNull())
    parents = rows.select("child", F.explode(F.array("paiId", "maeId")).alias("parent"))
    return parents.where(F.col("parent").isNotNull() & (F.col("parent") != F.lit(""))).distinct()


def ancestor_closure(registry: DataFrame) -> DataFrame:
    """``identificador, ancestor_id, generations``: every ancestor at its least number of edges."""
    return closure_of(materialize(pedigree_edges(registry), "edges"))


def closure_of(edges: DataFrame) -> DataFrame:
    """The ancestor closure of written ``child, parent`` edges.

    Breadth-first and semi-naive: each round extends only the pairs found in
    the previous round by one edge and keeps those not found before.
    """
    found = [materialize(edges.select(F.col("child").alias("identificador"),
                                      F.col("parent").alias("ancestor_id"),
                                      F.lit(1).alias("generations")), "closure")]
    frontier = found[0]
    for generation in itertools.count(2):
        step = (frontier.join(edges, frontier.ancestor_id == edges.child)
                .select("identificador", F.col("parent").alias("ancestor_id"))
                .distinct())
        known = reduce(DataFrame.unionByName, found).select("identificador", "ancestor_id")
        fresh, seen = materialize_observed(step.join(known, ["identificador", "ancestor_id"], "left_anti")
                                           .withColumn("generations", F.lit(generation)), "closure",
                                           rows=F.count(F.lit(1)))
        if not seen["rows"]:
            log.info("ancestor_closure: %d generation(s)", generation - 1)
            return reduce(DataFrame.unionByName, found)
        found.append(fresh)
        frontier = fresh


def longest_chains(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Depth of every ``child`` that reaches no cycle, and the edges of those that do.

    Returns ``(node, depth)``, the edges in the longest chain of parents, and
    the ``child, parent`` edges left over. Topological peeling in parallel: each
    round settles the children whose parents are all settled, and writes only
    the edges still open, each with its parent's depth once that is known. A
    node without parents has depth 0 and no row.
    """
    inner = edges.select(F.col("child").alias("parent")).distinct().withColumn("inner", F.lit(True))
    waiting = materialize(edges.join(inner, "parent", "left").select(
        "child", "parent", F.when(F.col("inner").isNull(), F.lit(0)).alias("depth")), "open-edges")
    settled = []
    while True:
        ready = (waiting.groupBy("child").agg(F.count_if(F.col("depth").isNull()).alias("unknown"),
                                              (F.max("depth") + 1).alias("depth"))
                 .where("unknown = 0").select(F.col("child").alias("node"), "depth"))
        fresh, seen = materialize_observed(ready, "depth", rows=F.count(F.lit(1)))
        settled.append(fresh)
        if not seen["rows"]:
            log.info("longest_chains: settled after %d round(s)", len(settled))
            return reduce(DataFrame.unionByName, settled), waiting.select("child", "parent")
        still = waiting.join(fresh.select(F.col("node").alias("child")), "child", "left_anti")
        known = fresh.select(F.col("node").alias("parent"), F.col("depth").alias("found"))
        before, waiting = waiting, materialize(still.join(known, "parent", "left").select(
            "child", "parent", F.coalesce("depth", "found").alias("depth")), "open-edges")
        discard(before)


def cyclic_core(edges: DataFrame) -> DataFrame:
    """The ``child, parent`` edges that lie on a cycle or between two cycles.

    Animals that reach no cycle are peeled off first, then those that no cycle leads to.
    """
    _, above = longest_chains(edges)
    _, between = longest_chains(above.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
    return between.select(F.col("parent").alias("child"), F.col("child").alias("parent"))


def pedigree_cycles(registry: DataFrame) -> DataFrame:
    """Animals that are their own ancestor, with the length of the shortest cycle."""
    closure = closure_of(cyclic_core(pedigree_edges(registry)))
    return (closure.where(F.col("identificador") == F.col("ancestor_id"))
            .select("identificador", F.col("generations").alias("cycle_length")))


def pedigree_depth(registry: DataFrame) -> DataFrame:
    """``identificador, depth``: edges in the longest ancestor chain; null when a cycle is reachable."""
    edges = materialize(pedigree_edges(registry), "edges")
    settled, endless = longest_chains(edges)
    ident = resolve_identifier("RGD", "RGN")
    animals = registry.select(ident.alias("node")).where(F.col("node").isNotNull()).distinct()
    known = settled.unionByName(endless.select(F.col("child").alias("node")).distinct()
                                .withColumn("depth", F.lit(None).cast("int")))
    return animals.join(known.withColumn("linked", F.lit(True)), "node", "left").select(
        F.col("node").alias("identificador"),
        F.when(F.col("linked").isNull(), F.lit(0)).otherwise(F.col("depth")).alias("depth"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: every node of ``links(a, b)`` with the smallest node it is connected to.

    Each round merges a node into the neighbour (or itself) of smallest random
    rank, then keeps only the links between different merged nodes. The table
    of links shrinks every round, and no label gathers the rows of a large
    component, as it would when labels spread through the full graph. A link
    from a node to itself names a node without neighbours.
    """
    links = materialize(links.select("a", "b").distinct(), "links")
    rounds: list[DataFrame] = []
    left = 1
    while left:
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
                                              F.struct("a", F.col("a").alias("b")),
                                              F.struct(F.col("b").alias("a"), "b"))).alias("end")).select("end.*")
        rank = F.struct(F.xxhash64("b", F.lit(len(rounds))).alias("rank"), "b")
        merged = materialize(ends.groupBy(F.col("a").alias("node")).agg(F.min(rank)["b"].alias("into")), "merged")
        rounds.append(merged)
        a = merged.select(F.col("node").alias("a"), F.col("into").alias("into_a"))
        b = merged.select(F.col("node").alias("b"), F.col("into").alias("into_b"))
        open_links = links.join(a, "a").join(b, "b").where("into_a <> into_b").select(
            F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b")).distinct()
        before = links
        links, seen = materialize_observed(open_links, "links", rows=F.count(F.lit(1)))
        discard(before)
        left = seen["rows"]
    log.info("connected_components: settled after %d round(s)", len(rounds))
    labels = rounds.pop()
    for merged in reversed(rounds):
        later = labels.select(F.col("node").alias("into"), F.col("into").alias("last"))
        labels = merged.join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    labels = materialize(labels, "labels")
    smallest = labels.groupBy("into").agg(F.min("node").alias("component"))
    return labels.join(smallest, "into").select("node", "component")


def family_components(registry: DataFrame) -> DataFrame:
    """``node_id, component_id, size``: connected families, labelled by their smallest identifier."""
    ident = resolve_identifier("RGD", "RGN")
    alone = registry.select(ident.alias("a"), ident.alias("b")).where(F.col("a").isNotNull())
    links = pedigree_edges(registry).select(F.col("child").alias("a"), F.col("parent").alias("b"))
    labels = materialize(connected_components(links.unionByName(alone)), "families")
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("node_id"),
                                                  F.col("component").alias("component_id"), "size")
