"""Consolidation, inbreeding, receipts, name matching and cycles against plain models."""

import datetime as dt
import os
import random
import unicodedata
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from compare import assert_same_rows
from herdbook.operators import consolidation, graph, inbreeding
from herdbook.plans import reconcile_jobs, registry_jobs
from herdbook.sources import schemas


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    con = duckdb.connect()

    def rows(name, columns="*"):
        found = con.execute(f"SELECT {columns} FROM read_parquet('{tables_dir}/{name}.parquet')")
        return [dict(zip([c[0] for c in found.description], r)) for r in found.fetchall()]
    docs = [tuple(r.values()) for r in rows("pedigree_docs", "batch_file, root_pos, doc")]
    return {"dir": tables_dir, "docs": docs, "registry": rows("registry_animals"), "flat": rows("flat_records"),
            "manifest": {r["batch_file"]: r["association"] for r in rows("batch_manifest")}}


def registry_of(spark, rows):
    """Registry rows from (animal_id, RGN, RGD, father, mother)."""
    return spark.createDataFrame([(i, rgn, rgd, "X", None, None, f, m) for i, rgn, rgd, f, m in rows], schemas.REGISTRY)


def test_consolidated_animals_match_model(spark, tables):
    records = [((r["RGD_raw"], r["RGN"]), r["nome"], r["sexo"], bf.parse_date(r["dataNascimento"]), None)
               for r in bf.flatten(tables["docs"])]
    records += [((r["RGD"], r["RGN"]), r["nome"], r["sexo"], bf.parse_date(r["dataNascimento"]), None)
                for r in {(r["batch_file"], r["line_no"]): r for r in tables["flat"]}.values()]
    records += [((r["RGD"], r["RGN"]), r["nome"], r["sexo"], r["dataNascimento"], r["animal_id"]) for r in tables["registry"]]
    group = {}
    named = []
    for ids, *rest in records:
        ids = [i for i in ids if i not in (None, "", "nan")]
        if ids:
            named.append((ids[0], rest))
            merged = set().union(*(group.get(i, {i}) for i in ids))
            for i in merged:
                group[i] = merged
    animals = {}
    for first, rest in named:
        animals.setdefault(min(group[first], key=str.encode), (group[first], []))[1].append(rest)

    def usual(values):
        counts = Counter(v for v in values if v not in (None, ""))
        return min(counts, key=lambda v: (-counts[v], v.encode() if isinstance(v, str) else v), default=None)
    expected = [(key, sorted(ids, key=str.encode), len(said), sorted(r[3] for r in said if r[3] is not None),
                 usual(bf.normalize(r[0]) for r in said), usual(bf.normalize(r[1]) for r in said),
                 usual(r[2] and r[2].date() for r in said)) for key, (ids, said) in animals.items()]
    got = reconcile_jobs.consolidated_animals(spark, tables["dir"])
    assert got.columns == ["animal_key", "identifiers", "records", "registry_ids", "nome", "sexo", "dataNascimento"]
    assert_same_rows([tuple(r) for r in got.collect()], expected, "consolidated_animals")


def test_consolidated_pedigree_matches_model(spark, tables):
    records = [((r["RGD_raw"], r["RGN"]), r["paiId"], r["maeId"]) for r in bf.flatten(tables["docs"])]
    records += [((r["RGD"], r["RGN"]), r["paiId"], r["maeId"]) for r in [
        *{(r["batch_file"], r["line_no"]): r for r in tables["flat"]}.values(), *tables["registry"]]]
    records = [([i for i in ids if i not in (None, "", "nan")], parents) for ids, *parents in records]
    group = {}
    for ids, _ in records:
        merged = set().union(*(group.get(i, {i}) for i in ids))
        for i in merged:
            group[i] = merged
    key = {i: min(members, key=str.encode) for i, members in group.items()}
    named = {k: (Counter(), Counter()) for k in key.values()}
    for ids, parents in records:
        for parent, counts in zip(parents, named[key[ids[0]]] if ids else ()):
            if parent not in (None, "", "nan") and key.get(parent, parent) != key[ids[0]]:
                counts[key.get(parent, parent)] += 1
    expected = [(k, *(min(c, key=lambda p: (-c[p], p.encode()), default=None) for c in sides), *map(len, sides))
                for k, sides in named.items()]
    got = reconcile_jobs.consolidated_pedigree(spark, tables["dir"])
    assert_same_rows([tuple(r) for r in got.collect()], expected, "consolidated_pedigree")


def test_receipts_match_model(spark, tables):
    elements = bf.elements(tables["docs"])
    accepted = bf.accepted_files(elements)
    kept = bf.traverse(tables["docs"])
    visited = {(r["batch_file"], r["root_pos"]) for r in kept if r["path"] == ""}
    names, first = {}, set()
    for r in kept:
        ident = r["RGD"] if r["RGD"] is not None else r["RGN"]
        if ident is not None and bf.parse_date(r["dataNascimento"]) and (ident, bf.normalize(r["nome"])) not in names:
            names[ident, bf.normalize(r["nome"])] = r
            first.add((r["batch_file"], r["root_pos"], r["path"]))
    registered = {}
    for r in tables["registry"]:
        registered.setdefault((r["RGD"] or r["RGN"], bf.normalize(r["nome"])), []).append(r)

    def outcome(key, status, node, ident):
        if key[0] not in accepted:
            return "file_rejected"
        if status != "object":
            return "not_an_animal"
        born = bf.parse_date(bf.text(node.get("DataNascimento")))
        if key not in visited:
            return "repeated"
        if ident in (None, "nan"):
            return "no_identifier"
        if born is None:
            return "invalid_date"
        if (*key, "") not in first:
            return "repeated"
        rows = registered.get((ident, bf.normalize(bf.text(node.get("Nome")))), [])
        same = [r["dataNascimento"] is not None and r["dataNascimento"].date() == born.date()
                and bf.normalize(r["sexo"]) == bf.normalize(bf.text(node.get("Sexo"))) for r in rows]
        return "new" if not rows else "confirmed" if all(same) else "divergent"
    expected = [(*key, tables["manifest"].get(key[0]), bf.identifier(node), outcome(key, status, node, bf.identifier(node)))
                for key, (status, node) in elements.items()]
    got = reconcile_jobs.delivery_receipts(spark, tables["dir"])
    assert_same_rows([tuple(r) for r in got.collect()], expected, "delivery_receipts")
    recipients = {os.path.basename(os.path.dirname(f)) for f in got.inputFiles()}
    assert len(recipients) == len({row[2] for row in expected})


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(left[j] + 1, row[-1] + 1, left[j - 1] + (x != y)))
    return row[-1]


def plain_name(name):
    return "".join(c for c in unicodedata.normalize("NFD", bf.normalize(name)) if not unicodedata.category(c).startswith("M"))


def matches_of(nodes, registry, edits=3):
    by_day = {}
    for r in registry:
        if r["dataNascimento"] is not None and plain_name(r["nome"]):
            by_day.setdefault(r["dataNascimento"].date(), []).append((plain_name(r["nome"]), r))
    found = []
    for *place, name, born in nodes:
        born = bf.parse_date(born)
        for other, r in by_day.get(born.date(), []) if born and plain_name(name) else []:
            apart = edits_between(plain_name(name), other)
            if apart <= edits:
                found.append((*place, r["animal_id"], r["RGD"] or r["RGN"], apart))
    return found


def test_name_matches_are_those_of_all_pairs(spark, tables):
    nodes = [(r["batch_file"], r["root_pos"], r["path"], r["nome"], r["dataNascimento"]) for r in bf.flatten(tables["docs"])
             if (r["RGD"] or r["RGN"]) in (None, "")]
    got = reconcile_jobs.unidentified_animal_matches(spark, tables["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], matches_of(nodes, tables["registry"]), "unidentified_animal_matches")


def model_kinship(rows):
    """Kinship by its definition; rows are (animal_id, RGN, RGD, father, mother). Null for animals with a circular pedigree."""
    parents = {}
    for _, rgn, rgd, father, mother in sorted(rows, key=lambda r: r[0]):
        if rgd or rgn:
            parents.setdefault(rgd or rgn, (father or None, mother or None))

    def ancestors(a):
        found, todo = set(), [a]
        while todo:
            for p in parents.get(todo.pop(), ()):
                if p is not None and p not in found:
                    found.add(p)
                    todo.append(p)
        return found
    above = {a: ancestors(a) for a in {*parents, *(p for ps in parents.values() for p in ps if p)}}

    def kinship(a, b):
        if a is None or b is None:
            return 0.0
        if a == b:
            return (1 + kinship(*parents.get(a, (None, None)))) / 2
        if a in above.get(b, ()):
            a, b = b, a
        father, mother = parents.get(a, (None, None))
        return (kinship(father, b) + kinship(mother, b)) / 2
    circular = {a for a in above if any(x in above[x] for x in {a, *above[a]})}
    return parents, lambda a, b, *children: None if circular & {a, b, *children} else kinship(a, b)


def model_inbreeding(rows):
    parents, kinship = model_kinship(rows)
    return {a: kinship(*parents[a], a) for a in parents}


def test_inbreeding_of_registry_matches_definition(spark, tables):
    rows = [(r["animal_id"], r["RGN"], r["RGD"], r["paiId"], r["maeId"]) for r in tables["registry"]]
    got = registry_jobs.inbreeding_coefficients(spark, tables["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], model_inbreeding(rows).items(), "inbreeding_coefficients")


def test_inbreeding_and_cycles_of_close_kin(spark):
    """A made-up herd: full siblings bred with each other, one animal as both parents, and two loops in the links."""
    draw = random.Random(3)
    rows = [(1, "S", None, None, None), (2, "D", "", "", None), (3, "A", None, "S", "D"), (4, "B", None, "S", "D"),
            (5, "C", None, "A", "B"), (6, "E", None, "C", "C"), (7, "E", None, "S", "D"), (8, "L1", None, "L2", "S"),
            (9, "L2", None, "L1", None), (10, "M", None, "L1", "D"), (11, "O", None, "O", "M"), (12, None, None, "S", "D"),
            (13, "", None, "S", "D"), (14, "P", None, "not registered", "A")]
    rows += [(20 + i, f"R{i}", None, draw.choice([None, *(f"R{j}" for j in range(max(0, i - 5), i))]),
              draw.choice(["E", *(f"R{j}" for j in range(max(0, i - 5), i))])) for i in range(8)]
    registry = registry_of(spark, rows)
    got = {r[0]: r[1] for r in inbreeding.inbreeding_coefficients(registry).collect()}
    assert got == pytest.approx(model_inbreeding(rows)) and got["C"] == 0.25 and got["M"] is None
    assert {r[0]: r[1] for r in graph.pedigree_cycles(registry).collect()} == {"L1": 2, "L2": 2, "O": 1}
    depth = {r[0]: r[1] for r in graph.pedigree_depth(registry).collect()}
    assert (depth["S"], depth["C"], depth["E"], depth["M"]) == (0, 2, 3, None)


def test_matings_of_registry_match_definition(spark, tables):
    registry = tables["registry"]
    _, kinship = model_kinship([(r["animal_id"], r["RGN"], r["RGD"], r["paiId"], r["maeId"]) for r in registry])
    sires = Counter(r["paiId"] for r in registry if r["paiId"])
    best = sorted(sires, key=lambda s: (-sires[s], s.encode()))[:20]
    sexes = {}
    for r in sorted(registry, key=lambda r: r["animal_id"]):
        sexes.setdefault(r["RGD"] or r["RGN"] or None, bf.normalize(r["sexo"]))
    females = [a for a, sex in sexes.items() if a and sex == "F"]
    expected = [(a, s, kinship(a, s)) for a in females for s in best if a != s]
    got = registry_jobs.mating_forecast(spark, tables["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], expected, "mating_forecast")


def test_matings_of_close_kin(spark):
    """A made-up herd with a daughter, half and full sisters, an inbred cow and a loop in the links."""
    rows = [(1, "S", None, None, None), (2, "D", None, None, None), (3, "A", None, "S", "D"), (4, "B", None, "S", "D"),
            (5, "H", None, "S", "other"), (6, "I", None, "B", "A"), (7, "L", None, "L", "A"), (8, "K", None, "L", "A")]
    registry = registry_of(spark, rows).withColumn("sexo", F.when(F.col("RGN").isin("S", "B"), "M").otherwise(" f "))
    sires = spark.createDataFrame([("S",), ("B",), ("unknown",), ("L",), ("A",)], "sire_id string")
    got = {(r[0], r[1]): r[2] for r in inbreeding.mating_forecast(registry, sires).collect()}
    _, kinship = model_kinship(rows)
    assert got == pytest.approx({(a, s): kinship(a, s) for a in "DAHILK" for s in ("S", "B", "unknown", "L", "A") if a != s})
    assert got["A", "S"] == 0.25 and got["H", "B"] == 0.125 and got["D", "unknown"] == 0 and got["K", "S"] is None


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], schemas.REGISTRY)
    nodes = spark.createDataFrame([], "Rgn string, Rgd string, Nome string, Sexo string, DataNascimento string")
    assert inbreeding.inbreeding_coefficients(empty).collect() == []
    assert graph.pedigree_cycles(empty).collect() == []
    assert consolidation.consolidate_animals(nodes, spark.createDataFrame([], schemas.FLAT_RECORDS), empty).collect() == []
