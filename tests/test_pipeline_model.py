"""The document import matches a plain-Python, row-by-row model of the same rules."""

import os

import duckdb
import pytest

import brute_force as bf
from compare import assert_same_rows
from herdbook.plans import document_jobs, flat_jobs, reconcile_jobs, registry_jobs

REGISTRY_COLUMNS = ["animal_id", "RGN", "RGD", "nome", "sexo", "dataNascimento", "paiId", "maeId"]
STAGING = ["RGN", "RGD", "nome", "sexo", "dataNascimento", "paiId", "maeId", "identificador"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    con = duckdb.connect()
    docs = con.execute(f"SELECT batch_file, root_pos, doc FROM '{tables_dir}/pedigree_docs.parquet'").fetchall()
    registry = [dict(zip(REGISTRY_COLUMNS, r)) for r in
                con.execute(f"SELECT {', '.join(REGISTRY_COLUMNS)} FROM '{tables_dir}/registry_animals.parquet'").fetchall()]
    kept = bf.traverse(docs)
    staged, invalid = bf.clean(kept)
    return {"dir": tables_dir, "docs": docs, "registry": registry, "all": bf.flatten(docs), "kept": kept,
            "staged": staged, "invalid": invalid}


def test_flatten_matches_model(spark, case):
    rows = document_jobs.pedigree_flatten(spark, case["dir"]).collect()
    expected = [(r["batch_file"], r["root_pos"], r["path"], len(r["path"]), r["RGN"], r["RGD_raw"], r["nome"],
                 r["sexo"], r["dataNascimento"]) for r in case["all"]]
    assert_same_rows([tuple(r) for r in rows], expected, "pedigree_flatten")


def test_visit_keys_match_model(spark, case):
    rows = document_jobs.visit_key(spark, case["dir"]).collect()
    expected = [(r["batch_file"], r["root_pos"], r["path"], r["visit_key"]) for r in case["all"]]
    assert_same_rows([tuple(r) for r in rows], expected, "visit_key")


def test_parent_links_match_model(spark, case):
    rows = document_jobs.parent_links(spark, case["dir"]).collect()
    expected = [(r["batch_file"], r["root_pos"], r["path"], r["paiId"], r["maeId"]) for r in case["all"]]
    assert_same_rows([tuple(r) for r in rows], expected, "parent_links")


def test_pruned_records_match_model(spark, case):
    rows = document_jobs.flat_animal_records(spark, case["dir"]).collect()
    cols = ["batch_file", "root_pos", "path", "RGN", "RGD", "nome", "sexo", "dataNascimento", "paiId", "maeId"]
    assert_same_rows([tuple(r) for r in rows], [tuple(r[c] for c in cols) for r in case["kept"]], "flat_animal_records")


def test_pruned_keys_are_unique_and_enclosed(spark, case):
    kept = document_jobs.prune_repeats(spark, case["dir"]).collect()
    keys = [r["visit_key"] for r in kept]
    assert len(keys) == len(set(keys))
    positions = {(r["batch_file"], r["root_pos"], r["path"]) for r in kept}
    for f, p, path, _ in kept:
        assert path == "" or (f, p, path[:-1]) in positions


def test_first_occurrence_matches_model(spark, case):
    first = {}
    for r in case["all"]:
        k = (r["batch_file"].encode(), r["root_pos"], r["path"].encode())
        if r["visit_key"] not in first or k < first[r["visit_key"]][0]:
            first[r["visit_key"]] = (k, (r["visit_key"], r["batch_file"], r["root_pos"], r["path"]))
    rows = document_jobs.first_occurrence(spark, case["dir"]).collect()
    assert_same_rows([tuple(r) for r in rows], [v for _, v in first.values()], "first_occurrence")


def test_staging_matches_model(spark, case):
    rows = document_jobs.clean_records(spark, case["dir"]).collect()
    assert_same_rows([tuple(r) for r in rows], [tuple(s[c] for c in STAGING) for s in case["staged"]], "clean_records")


def test_divergences_match_model(spark, case):
    rows = reconcile_jobs.import_and_reconcile(spark, case["dir"]).collect()
    assert_same_rows([tuple(r) for r in rows], bf.reconcile(case["staged"], case["registry"]), "import_and_reconcile")


def test_new_and_matched_partition_the_staging(spark, case):
    new = {(r["identificador"], r["nome"]) for r in reconcile_jobs.new_records(spark, case["dir"]).collect()}
    matched = {(r["identificador"], r["nome"]) for r in reconcile_jobs.match_records(spark, case["dir"]).collect()}
    staged = {(s["identificador"], s["nome"]) for s in case["staged"]}
    assert new | matched == staged and not (new & matched)


def test_report_laws(spark, case):
    totals = reconcile_jobs.divergence_totals(spark, case["dir"]).first()
    freq = reconcile_jobs.divergence_frequency(spark, case["dir"]).collect()
    cells = reconcile_jobs.cell_differences(spark, case["dir"]).count()
    assert sum(r["Quantidade"] for r in freq) == totals["total"]
    assert cells == totals["date_divergences"] + totals["sex_divergences"]
    quantities = [r["Quantidade"] for r in freq]
    assert quantities == sorted(quantities, reverse=True)


def test_invalid_date_values_add_up(spark, case):
    rows = document_jobs.invalid_date_values(spark, case["dir"]).collect()
    assert sum(r["occurrences"] for r in rows) == case["invalid"]


def test_flat_reconciliation_runs_on_odd_rows(spark, case):
    assert flat_jobs.reconcile_flat_batch(spark, case["dir"]).count() >= 0
    assert registry_jobs.database_scan(spark, case["dir"]).count() == len(case["registry"])


def _registry_keys(registry):
    return {(r["RGD"] if r["RGD"] not in (None, "") else r["RGN"], bf.normalize(r["nome"])) for r in registry}


def test_dangling_links_match_model(spark, case):
    known = {s["identificador"] for s in case["staged"]}
    known |= {r["RGD"] if r["RGD"] not in (None, "") else r["RGN"] for r in case["registry"]}
    expected = [(s["identificador"], s["nome"], link, s[col]) for s in case["staged"]
                for link, col in (("Pai", "paiId"), ("Mae", "maeId")) if s[col] is not None and s[col] not in known]
    got = reconcile_jobs.dangling_parent_links(spark, case["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], expected, "dangling_parent_links")


def test_per_batch_profiles_match_model(spark, case):
    keys = _registry_keys(case["registry"])
    rows = bf.reconcile(case["staged"], case["registry"])
    by_key = {}
    for r in rows:
        by_key.setdefault((r[0], r[1]), []).append(r)
    per_batch, coverage = {}, {}
    for s in case["staged"]:
        key = (s["identificador"], s["nome"])
        f = s["batch_file"]
        cov = coverage.setdefault(f, [0, 0, 0, 0])
        cov[0] += 1
        cov[1 if key not in keys else 2] += 1
        if by_key.get(key):
            cov[3] += 1
            b = per_batch.setdefault(f, [0, 0, 0])
            for r in by_key[key]:
                b[0] += 1
                b[1] += r[6]
                b[2] += r[7]
    got = reconcile_jobs.divergences_by_batch(spark, case["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], [(f, *v) for f, v in per_batch.items()], "divergences_by_batch")
    got = reconcile_jobs.reconciliation_coverage(spark, case["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], [(f, *v) for f, v in coverage.items()], "reconciliation_coverage")


def test_document_profiles_match_model(spark, case):
    import collections
    docs = case["docs"]
    elems = bf.elements(docs)
    accepted = bf.accepted_files(elems)
    manifest = {r[0] for r in duckdb.connect().execute(
        f"SELECT batch_file FROM '{case['dir']}/batch_manifest.parquet'").fetchall()}
    rows_per_file = collections.Counter(d[0] for d in docs)
    nodes_per_file = collections.Counter(r["batch_file"] for r in case["all"])
    expected = []
    for f in rows_per_file:
        statuses = collections.Counter(s for (ff, _), (s, _) in elems.items() if ff == f)
        n = sum(statuses.values())
        expected.append((f, n, rows_per_file[f] - n, statuses["object"], statuses["empty"], statuses["other"],
                         statuses["malformed"], f in accepted, f in manifest, nodes_per_file[f] if f in accepted else 0))
    got = document_jobs.batch_quality_summary(spark, case["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], expected, "batch_quality_summary")

    roots = bf.roots(docs)
    got = document_jobs.root_explode(spark, case["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], [(f, p, i + 1) for i, (f, p, _) in enumerate(roots)], "root_explode")


def test_identifier_profiles_match_model(spark, case):
    groups = {}
    for r in case["all"]:
        ident = r["RGD"] if r["RGD"] is not None else r["RGN"]
        if ident in (None, ""):
            continue
        g = groups.setdefault(ident, [0, set(), set(), set()])
        g[0] += 1
        g[1].add(bf.normalize(r["nome"]))
        born = bf.parse_date(r["dataNascimento"])
        g[2].add(born.date() if born else None)
        g[3].add(bf.normalize(r["sexo"]))
    expected = [(k, g[0], len(g[1]), len(g[2]), len(g[3])) for k, g in groups.items()
                if len(g[1]) > 1 or len(g[2]) > 1 or len(g[3]) > 1]
    got = document_jobs.identifier_conflicts(spark, case["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], expected, "identifier_conflicts")
    unidentified = [(r["batch_file"], r["root_pos"], r["path"], r["visit_key"], r["nome"], r["dataNascimento"])
                    for r in case["all"] if (r["RGD"] if r["RGD"] is not None else r["RGN"]) in (None, "")]
    got = document_jobs.unidentified_animals(spark, case["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], unidentified, "unidentified_animals")


def test_staging_profiles_match_model(spark, case):
    import collections
    sample = [tuple(s[c] for c in STAGING) for s in case["staged"]
              if bf.unit_draw(0, "audit", s["identificador"], s["nome"]) < 0.01]
    got = document_jobs.audit_sample(spark, case["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], sample, "audit_sample")
    sexes = collections.Counter(s["sexo"] for s in case["staged"])
    got = document_jobs.sex_value_profile(spark, case["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], list(sexes.items()), "sex_value_profile")


def test_sex_conflicts_by_batch_match_model(spark, case):
    import collections
    father, mother = collections.Counter(), collections.Counter()
    for r in case["all"]:
        father[r["paiId"]] += r["paiId"] not in (None, "")
        mother[r["maeId"]] += r["maeId"] not in (None, "")
    for r in case["registry"]:
        father[r["paiId"]] += r["paiId"] not in (None, "")
        mother[r["maeId"]] += r["maeId"] not in (None, "")
    manifest = dict(duckdb.connect().execute(
        f"SELECT batch_file, association FROM '{case['dir']}/batch_manifest.parquet'").fetchall())
    per_file = {}
    for r in case["all"]:
        ident = r["RGD"] if r["RGD"] is not None else r["RGN"]
        sexo = bf.normalize(r["sexo"])
        if ident in (None, ""):
            continue
        if (sexo == "F" and father[ident] > 0) or (sexo == "M" and mother[ident] > 0):
            entry = per_file.setdefault(r["batch_file"], [0, set()])
            entry[0] += 1
            entry[1].add(ident)
    expected = [(f, manifest.get(f), n, len(ids)) for f, (n, ids) in per_file.items()]
    got = document_jobs.sex_conflicts_by_batch(spark, case["dir"]).collect()
    assert_same_rows([tuple(r) for r in got], expected, "sex_conflicts_by_batch")
