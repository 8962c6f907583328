"""Repairing the registered pedigree by dropping few parent links.

A link is impossible if the parent is known not to be older. Of the others, only those on cycles are of interest, and few
animals lie there. Groups of them are repaired each by one task. Larger groups than a task should hold are put in order
instead, which drops too much, and links are then put back wherever that closes no cycle.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdbook.functions.identifiers import resolve_identifier
from herdbook.functions.text import empty_to_null
from herdbook.operators.graph import connected_components, cyclic_core
from herdbook.operators.inbreeding import recorded_parents
from herdbook.session import materialize

#: Links of a connected group that one task repairs.
GROUP_LINKS = 5000
#: Groups of mutual ancestors with at most this many links are repaired with the fewest cuts.
FEWEST_UP_TO = 12

LINK = ["child", "parent", "link"]
COLUMNS = {"Pai": "paiId", "Mae": "maeId"}


def mutual_ancestors(links: list[tuple[str, str]]) -> dict[str, int]:
    """For every animal of the ``(child, parent)`` links a number that it shares with those that are its ancestors and descendants."""
    up, down = defaultdict(list), defaultdict(list)
    for child, parent in links:
        up[child].append(parent)
        down[parent].append(child)
    done, order = set(), []
    for start in [*up, *down]:  # children come after all that can be reached from them
        path = [] if start in done else [(start, iter(up[start]))]
        done.add(start)
        while path:
            animal, ahead = path[-1]
            after = next((p for p in ahead if p not in done), None)
            if after is None:
                order.append(path.pop()[0])
            else:
                done.add(after)
                path.append((after, iter(up[after])))
    group: dict[str, int] = {}
    for number, start in enumerate(reversed(order)):
        todo = [] if start in group else [start]
        while todo:
            if (animal := todo.pop()) not in group:
                group[animal] = number
                todo += [c for c in down[animal] if c not in group]
    return group


def has_cycle(links: list[tuple[str, str]]) -> bool:
    group = mutual_ancestors(links)
    return len(set(group.values())) < len(group) or any(child == parent for child, parent in links)


def fewest_cuts(links: list[tuple[str, str]]) -> set[int]:
    """Which of the ``(child, parent)`` links to drop so that no cycle is left, none of them needlessly."""
    group, inside, cuts = mutual_ancestors(links), defaultdict(list), set()
    for i, (child, parent) in enumerate(links):
        if group[child] == group[parent]:
            inside[group[child]].append(i)
    for members in inside.values():
        if len(members) <= FEWEST_UP_TO:
            cuts |= next(set(chosen) for count in range(len(members) + 1) for chosen in combinations(members, count)
                         if not has_cycle([links[i] for i in members if i not in chosen]))
        else:
            cuts |= _enough_cuts(links, members)
    return cuts


def _enough_cuts(links: list[tuple[str, str]], members: list[int]) -> set[int]:
    """Keep every link that closes no cycle with those kept before; links of animals with few others come first."""
    degree = defaultdict(int)
    for i in members:
        degree["child", links[i][0]] += 1
        degree["parent", links[i][1]] += 1
    up, cuts = defaultdict(set), set()
    for i in sorted(members, key=lambda i: (min(degree["child", links[i][0]], degree["parent", links[i][1]]), links[i])):
        child, parent = links[i]
        seen, todo = {parent}, [parent]
        while todo and child not in seen:
            fresh = up[todo.pop()] - seen
            seen |= fresh
            todo += fresh
        if child in seen:
            cuts.add(i)
        else:
            up[child].add(parent)
    return cuts


def _cuts_in_tasks(core: DataFrame) -> DataFrame:
    def repair(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in LINK])
        cuts = fewest_cuts(list(zip(group["child"].to_pylist(), group["parent"].to_pylist(), strict=True)))
        return group.select(LINK).take(pa.array(sorted(cuts), pa.int64()))

    return core.groupBy("component").applyInArrow(repair, "child string, parent string, link string")


def _cuts_in_rounds(core: DataFrame) -> DataFrame:
    """The same for groups of any size: put back one link per group and round, unless it closes a cycle."""
    backward = F.col("parent") >= F.col("child")
    kept, waiting = core.where(~backward).select(LINK), core.where(backward)
    cuts = waiting.select(LINK).limit(0)
    while not waiting.isEmpty():
        tried = materialize(waiting.groupBy("component").agg(F.min(F.struct(LINK)).alias("first")).select("first.*"), "tried")
        core_now = cyclic_core(kept.select("child", "parent").unionByName(tried.select("child", "parent")).distinct())
        needed = materialize(tried.join(core_now.distinct(), ["child", "parent"], "left_semi").select(LINK), "needed-cuts")
        cuts = cuts.unionByName(needed)
        kept = materialize(kept.unionByName(tried.join(needed, LINK, "left_anti").select(LINK)), "kept-links")
        waiting = materialize(waiting.join(tried, LINK, "left_anti").select("component", *LINK), "waiting-links")
    return cuts


def pedigree_repairs(registry: DataFrame) -> DataFrame:
    """``identificador, link, parent_id, reason`` of the parent links to drop.

    Dropped are links to a parent that isn't known to be born earlier though both birth days are known ('birth_date'),
    and of the others so few that no animal is its own ancestor ('cycle'): putting any single one back would make one.
    """
    animals = materialize(recorded_parents(registry), "parents")
    parents = F.explode(F.array(*[F.struct(F.lit(link).alias("link"), F.col(column).alias("parent"))
                                  for link, column in (("Pai", "father"), ("Mae", "mother"))])).alias("named")
    links = animals.select(F.col("animal").alias("child"), "born", parents).select("child", "born", "named.*")
    births = animals.select(F.col("animal").alias("parent"), F.col("born").alias("parent_born"))
    links = materialize(links.where(F.col("parent").isNotNull()).join(births, "parent", "left").select(
        *LINK, F.coalesce(F.col("parent_born") >= F.col("born"), F.lit(False)).alias("impossible")), "links")

    possible = links.where("not impossible")
    core = cyclic_core(possible.select("child", "parent").distinct())
    groups = connected_components(core.select(F.col("child").alias("a"), F.col("parent").alias("b")))
    core = possible.join(core.distinct(), ["child", "parent"], "left_semi").join(
        groups.withColumnRenamed("node", "child"), "child").select("component", *LINK)
    core = materialize(core, "cyclic-links")
    large = materialize(core.groupBy("component").count().where(F.col("count") > GROUP_LINKS).select("component"), "large-groups")
    cuts = _cuts_in_tasks(core.join(large, "component", "left_anti")).unionByName(
        _cuts_in_rounds(core.join(large, "component", "left_semi").select("component", *LINK)))
    dropped = links.where("impossible").select(*LINK, F.lit("birth_date").alias("reason")).unionByName(
        cuts.withColumn("reason", F.lit("cycle")))
    return dropped.select(F.col("child").alias("identificador"), "link", F.col("parent").alias("parent_id"), "reason")


def without_links(registry: DataFrame, dropped: DataFrame) -> DataFrame:
    """The registry with the dropped links set to null in every row of the animal that names that parent."""
    by_animal = dropped.groupBy("identificador").agg(*[
        F.min(F.when(F.col("link") == link, F.col("parent_id"))).alias(f"_{column}") for link, column in COLUMNS.items()])
    animal = empty_to_null(resolve_identifier("RGD", "RGN"))
    joined = registry.withColumn("_animal", animal).join(by_animal.withColumnRenamed("identificador", "_animal"), "_animal", "left")
    return joined.select(*[F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.col(c)).alias(c) if c in COLUMNS.values() else F.col(c)
                           for c in registry.columns])
