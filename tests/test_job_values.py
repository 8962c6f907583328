"""Columns that no other test pins down, value by value."""

import json
import os

import duckdb
import pytest

import brute_force as bf
from compare import assert_same_rows
from herdbook.operators import hierarchy, inference
from herdbook.plans import perturb_jobs, reconcile_jobs
from herdbook.sources import schemas


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def read(tables_dir, name, columns):
    return duckdb.connect().execute(f"SELECT {columns} FROM '{tables_dir}/{name}.parquet'").fetchall()


def test_matched_pairs_hold_both_sides(spark, tables_dir):
    staged = bf.clean(bf.traverse(read(tables_dir, "pedigree_docs", "batch_file, root_pos, doc")))[0]
    registered = {}
    for animal, rgn, rgd, name, sex, born in read(tables_dir, "registry_animals",
                                                  "animal_id, RGN, RGD, nome, sexo, dataNascimento"):
        registered.setdefault((rgd or rgn, bf.normalize(name)), []).append((animal, born, bf.normalize(sex)))
    expected = [(s["identificador"], s["nome"], animal, s["dataNascimento"], born, s["sexo"], sex)
                for s in staged for animal, born, sex in registered.get((s["identificador"], s["nome"]), [])]
    assert any(e[3] != e[4] for e in expected) and any(e[5] != e[6] for e in expected), "equal sides would hide a swap"
    got = reconcile_jobs.match_records(spark, tables_dir)
    assert_same_rows([tuple(r) for r in got.collect()], expected, "match_records")


def test_audit_counts_changes_and_lists_dates_that_could_not_move(spark, tables_dir):
    docs = read(tables_dir, "pedigree_docs", "batch_file, root_pos, doc")
    _, changed = bf.inject(docs)
    failed = []
    for batch_file, root_pos, doc in bf.distinct_docs(docs):
        status, node = bf.classify(doc)
        old = node.get("DataNascimento") if status == "object" else None
        if not old or bf.unit_draw(0, "DataNascimento", batch_file, root_pos) >= 0.2:
            continue
        born = bf.parse_date(old, check_range=False)
        if born is None or (born.month, born.day) == (2, 29):
            failed.append(old)
    assert len({changed["DataNascimento"], changed["Sexo"], len(failed)}) == 3 and failed
    row = perturb_jobs.perturbation_audit(spark, tables_dir).first()
    assert tuple(row) == (changed["DataNascimento"], changed["Sexo"], len(failed), sorted(set(failed), key=str.encode))


def test_identifiers_of_every_json_type_become_text(spark):
    """Elements made up for the test: the tables hold identifiers as strings only."""
    nodes = [{"Rgn": 7, "Rgd": "8"}, {"Rgn": "7", "Rgd": True}, {"Rgn": None, "Rgd": 12345678901234567890},
             {"Rgd": " x "}, {"Rgn": "", "Rgd": -1}]
    docs = spark.createDataFrame([("a.json", i, json.dumps(n)) for i, n in enumerate(nodes)],
                                 "batch_file string, root_pos long, doc string")
    rows = hierarchy.flatten_documents(docs).orderBy("root_pos").select("Rgn", "Rgd", "visit_key").collect()
    assert [tuple(r) for r in rows] == [("7", "8", "8"), ("7", "true", "true"),
                                        (None, "12345678901234567890", "12345678901234567890"),
                                        (None, " x ", " x "), ("", "-1", "-1")]


def test_missing_sex_comes_from_role_first_then_name(spark):
    """A made-up herd: registered names ending in A are female, those ending in O male."""
    names = [("ESTRELA", "F"), ("LUA", "F"), ("PRETA", "F"), ("TROVAO", "M"), ("RELAMPAGO", "M"), ("VENTO", "M")]
    registry = spark.createDataFrame([(i, f"N{i}", None, name, sex, None, "SIRE" if i else None, None)
                                      for i, (name, sex) in enumerate(names)], schemas.REGISTRY)
    staged = spark.createDataFrame(
        [("SIRE", "LINDA", "", None, "DAM"), ("DAM", "BRAVO", "MACHO", None, None), ("X", "SERENA", "?", None, None),
         ("Y", "TORDILHO", "", None, None), ("Z", "MIMOSA" + " MIMOSA" * 3000, "", None, None), ("K", "LUA", "M", None, None)],
        "identificador string, nome string, sexo string, paiId string, maeId string")
    got = {r["identificador"]: r for r in inference.infer_missing_sex(staged, registry).collect()}
    assert {k: (r["sexo_observed"], r["sexo_inferred"], r["method"]) for k, r in got.items()} == {
        "SIRE": ("", "M", "pedigree"), "DAM": ("MACHO", "F", "pedigree"), "X": ("?", "F", "name"),
        "Y": ("", "M", "name"), "Z": ("", "F", "name")}
    assert got["SIRE"]["confidence"] == 1 and all(0.5 < got[k]["confidence"] < 1 for k in "XYZ")


def test_missing_sex_of_animals_without_a_name(spark):
    """Made-up rows: blank names have no words, so only the share of each sex speaks."""
    registry = spark.createDataFrame([(i, f"N{i}", None, name, sex, None, None, None) for i, (name, sex) in enumerate(
        [(" ", "F"), ("", "F"), ("LUA", "F"), ("VENTO", "M")])], schemas.REGISTRY)
    staged = spark.createDataFrame([("X", "", "", None, None)],
                                   "identificador string, nome string, sexo string, paiId string, maeId string")
    row = inference.infer_missing_sex(staged, registry).first()
    assert (row["sexo_inferred"], row["method"], round(row["confidence"], 6)) == ("F", "name", 0.75)
