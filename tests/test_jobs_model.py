"""Streaming, sequential, perturbation, graph, approximate and inference jobs against plain models."""

import os

import duckdb
import pytest

import brute_force as bf
from compare import assert_same_rows
from herdbook.plans import document_jobs, perturb_jobs, reconcile_jobs, registry_jobs, stream_jobs

REGISTRY_COLUMNS = ["animal_id", "RGN", "RGD", "nome", "sexo", "dataNascimento", "paiId", "maeId"]


@pytest.fixture(scope="module")
def tables(data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    for t in ["pedigree_docs", "registry_animals", "flat_records", "batch_manifest"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    registry = [dict(zip(REGISTRY_COLUMNS, r)) for r in
                con.execute(f"SELECT {', '.join(REGISTRY_COLUMNS)} FROM registry_animals").fetchall()]
    return {"dir": tables_dir, "con": con, "registry": registry,
            "docs": con.execute("SELECT batch_file, root_pos, doc FROM pedigree_docs").fetchall()}


def test_streaming_import_keeps_first_seen_copies(spark, tables):
    rows = tables["con"].execute("SELECT batch_file, root_pos, received_at, doc FROM pedigree_docs").fetchall()
    best = bf.streaming_first_seen(rows)
    expected = [(k, r["batch_file"], r["root_pos"], r["path"], t, r["RGN"], r["RGD"], r["nome"], r["sexo"],
                 r["dataNascimento"], r["paiId"], r["maeId"]) for k, (_, r, t) in best.items()]
    got = stream_jobs.streaming_document_import(spark, tables["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], expected, "streaming_document_import")


def test_streaming_counts_match_reference_sql(spark, tables):
    got = stream_jobs.streaming_registration_counts(spark, tables["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], tables["con"].execute(stream_jobs.REGISTRATIONS_PER_DAY_SQL).fetchall(),
                     "streaming_registration_counts")


def test_streaming_alerts_match_model(spark, tables):
    index = {}
    for r in tables["registry"]:
        ident = r["RGD"] if r["RGD"] not in (None, "") else r["RGN"]
        index.setdefault((ident, bf.normalize(r["nome"])), []).append(r)
    expected = []
    for f, p, doc in bf.distinct_docs(tables["docs"]):
        status, node = bf.classify(doc)
        if status != "object":
            continue
        ident = bf.identifier(node)
        born = bf.parse_date(bf.text(node.get("DataNascimento")))
        if ident is None or ident == "nan" or born is None:
            continue
        nome, sexo = bf.normalize(bf.text(node.get("Nome"))), bf.normalize(bf.text(node.get("Sexo")))
        for r in index.get((ident, nome), []):
            d = 0 if r["dataNascimento"] is not None and r["dataNascimento"].date() == born.date() else 1
            s = 0 if bf.normalize(r["sexo"]) == sexo else 1
            if d or s:
                expected.append((f, p, ident, nome, r["animal_id"], d, s))
    got = stream_jobs.streaming_divergence_alerts(spark, tables["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], expected, "streaming_divergence_alerts")


def test_sequential_import_matches_a_loop_of_runs(spark, tables):
    manifest = dict(tables["con"].execute("SELECT batch_file, submitted_at FROM batch_manifest").fetchall())
    expected = bf.sequential_import(tables["docs"], manifest, tables["registry"])
    got = reconcile_jobs.sequential_batch_import(spark, tables["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], expected, "sequential_batch_import")
    ok = bf.accepted_files(bf.elements(tables["docs"]))
    runs = sorted((f for f in ok if f in manifest), key=lambda f: (manifest[f], f.encode()))
    per_file = {}
    for row in expected:
        per_file[row[0]] = per_file.get(row[0], 0) + 1
    history = reconcile_jobs.batch_import_history(spark, tables["dir"]).collect()
    assert_same_rows([tuple(r) for r in history],
                     [(i + 1, f, manifest[f], per_file.get(f, 0)) for i, f in enumerate(runs)], "batch_import_history")


def test_injection_counts_and_round_trip(spark, tables):
    altered, changed = bf.inject(tables["docs"])
    got = perturb_jobs.inject_divergences(spark, tables["dir"]).collect()
    assert sum(r["date_changed"] for r in got) == changed["DataNascimento"]
    assert sum(r["sex_changed"] for r in got) == changed["Sexo"]
    def flags(docs):
        rows = bf.reconcile(bf.clean(bf.traverse(docs))[0], tables["registry"], with_id=True)
        return {(r[0], r[1], r[9]): (r[6], r[7]) for r in rows}
    before, after = flags(tables["docs"]), flags(altered)
    detected = {"DataNascimento": sum(1 for k, (d, _) in after.items() if d == 1 and before.get(k, (0, 0))[0] != 1),
                "Sexo": sum(1 for k, (_, s) in after.items() if s == 1 and before.get(k, (0, 0))[1] != 1)}
    trip = {r["field"]: tuple(r)[1:] for r in perturb_jobs.perturbation_round_trip(spark, tables["dir"]).collect()}
    assert trip == {f: (changed[f], detected[f], changed[f] - detected[f]) for f in changed}


def test_json_sink_round_trip(spark, tables):
    import json
    got = {(r["batch_file"], r["root_pos"]): json.loads(r["doc"]) for r in
           perturb_jobs.json_sink(spark, tables["dir"]).collect()}
    expected = {}
    for f, p, doc in bf.distinct_docs(tables["docs"]):
        try:
            expected[(f, p)] = json.loads(doc)
        except ValueError:
            continue
    assert got == expected


def test_graph_jobs_match_model(spark, tables):
    graph = bf.edges(tables["registry"])
    closure = bf.closure(graph)
    got = registry_jobs.ancestor_closure(spark, tables["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], [(a, b, d) for (a, b), d in closure.items()], "ancestor_closure")
    cycles = {a: d for (a, b), d in closure.items() if a == b}
    assert {r[0]: r[1] for r in registry_jobs.pedigree_cycles(spark, tables["dir"]).collect()} == cycles
    nodes = set(graph) | {p for ps in graph.values() for p in ps}
    for r in tables["registry"]:
        ident = r["RGD"] if r["RGD"] not in (None, "") else r["RGN"]
        if ident is not None:
            nodes.add(ident)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for child, ps in graph.items():
        for p in ps:
            a, b = find(child), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = [(n, min(g, key=lambda s: s.encode()), len(g)) for g in groups.values() for n in g]
    got = registry_jobs.family_components(spark, tables["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], expected, "family_components")


def test_depth_matches_longest_chain(spark, tables):
    graph = bf.edges(tables["registry"])
    memo = {}

    def depth(n, stack=()):
        if n in stack:
            return None
        if n not in memo:
            ds = [depth(p, stack + (n,)) for p in graph.get(n, ())]
            memo[n] = None if any(d is None for d in ds) else max([d + 1 for d in ds], default=0)
        return memo[n]
    idents = set()
    for r in tables["registry"]:
        ident = r["RGD"] if r["RGD"] not in (None, "") else r["RGN"]
        if ident is not None:
            idents.add(ident)
    got = {r[0]: r[1] for r in registry_jobs.pedigree_depth(spark, tables["dir"]).collect()}
    assert got == {i: depth(i) for i in idents}


def test_approximate_jobs_are_close(spark, tables):
    occ = bf.flatten(tables["docs"])
    exact = {}
    for r in occ:
        ident = bf.identifier({"Rgd": r["RGD_raw"], "Rgn": r["RGN"]}) if (r["RGD_raw"] or r["RGN"]) else None
        if ident:
            exact.setdefault(r["batch_file"], set()).add(ident)
    got = {r[0]: r[1] for r in document_jobs.approx_distinct_animals_by_batch(spark, tables["dir"]).collect()}
    assert set(got) == set(exact)
    for f, ids in exact.items():
        assert abs(got[f] - len(ids)) <= 0.05 * len(ids)
    links = [r["paiId"] for r in occ if r["paiId"] is not None]
    shares = {}
    for p in links:
        shares[p] = shares.get(p, 0) + 1 / len(links)
    top = {r[0]: r[1] for r in document_jobs.approx_top_sires(spark, tables["dir"]).collect()}
    assert {p for p, s in shares.items() if s >= 0.01} <= set(top)
    assert all(shares[p] >= 0.009 and abs(top[p] - shares[p]) <= 0.001 for p in top)


def test_name_model_beats_the_majority_on_held_out_rows(spark, tables):
    from pyspark.sql import functions as F

    from herdbook.functions.sampling import unit_draw
    from herdbook.functions.text import normalize_text
    from herdbook.operators import inference
    from herdbook.sources import tables as table_io
    registry = table_io.registry_animals(spark, tables["dir"].replace("sf0.001", "sf0.01")).withColumn(
        "_u", unit_draw(F.lit("holdout"), F.col("animal_id").cast("string")))
    train, test = registry.where("_u >= 0.2"), registry.where("_u < 0.2")
    test = test.withColumn("truth", normalize_text("sexo")).where(F.col("truth").isin("M", "F"))
    model = inference.train_name_model(train)
    predicted = inference.predict_by_name(test, model, ["animal_id"]).join(test, "animal_id")
    accuracy = predicted.agg(F.avg((F.col("sex") == F.col("truth")).cast("double"))).first()[0]
    majority = test.groupBy("truth").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert accuracy >= majority


def test_birth_date_quartiles_are_within_one_percent_of_rank(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    docs = duckdb.connect().execute(f"SELECT batch_file, root_pos, doc FROM '{tables_dir}/pedigree_docs.parquet'").fetchall()
    manifest = dict(duckdb.connect().execute(
        f"SELECT batch_file, association FROM '{tables_dir}/batch_manifest.parquet'").fetchall())
    births = {}
    for f, _, node in bf.roots(docs):
        born = bf.parse_date(bf.text(node.get("DataNascimento")))
        if born is not None and f in manifest:
            births.setdefault(manifest[f], []).append(born.date())
    got = {r["association"]: r for r in document_jobs.approx_birth_date_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(births)
    for association, days in births.items():
        days.sort()
        n = len(days)
        for q, column in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            value = got[association][column]
            low = sum(d < value for d in days)
            high = sum(d <= value for d in days)
            target = q * n
            assert low - 0.01 * n <= target <= high + 0.01 * n, (association, column)
