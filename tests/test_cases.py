"""Divergence cases against a loop over all nodes in order of receipt, however the documents arrive."""

import datetime as dt
import json
import os
from collections import defaultdict

import duckdb
import pytest

import brute_force as bf
from compare import assert_same_rows
from herdbook.plans import stream_jobs
from herdbook.sources import schemas
from herdbook.streaming import documents as stream


def all_nodes(docs):
    """Nodes of every object element, whatever its file is called or holds besides."""
    def walk(f, p, path, node):
        yield bf.record(f, p, path, node)
        for step, parent in (("0", "Pai"), ("1", "Mae")):
            if bf.is_node(node.get(parent)):
                yield from walk(f, p, path + step, node[parent])
    for (f, p), (status, value) in bf.elements(docs).items():
        if status == "object":
            yield from walk(f, p, "", value)


def expected_cases(docs, registry):
    """docs: (file, position, doc, received); registry: (id, RGN, RGD, name, sex, birth, ...)."""
    received = {(f, p): t for f, p, _, t in docs}
    held = defaultdict(list)
    for i, rgn, rgd, name, sex, born, *_ in registry:
        held[rgd or rgn, bf.normalize(name)].append((i, {"DataNascimento": born and born.date(), "Sexo": bf.normalize(sex)}))
    cases = defaultdict(list)
    for r in sorted(all_nodes(d[:3] for d in docs), key=lambda r: (
            received[r["batch_file"], r["root_pos"]], r["batch_file"].encode(), r["root_pos"], r["path"])):
        ident = r["RGD_raw"] or r["RGN"]
        if ident in (None, "nan"):
            continue
        born = bf.parse_date(r["dataNascimento"])
        for i, values in held[ident, bf.normalize(r["nome"])]:
            for field, stated in (("DataNascimento", born and born.date()), ("Sexo", bf.normalize(r["sexo"]))):
                known, by = cases[i, field], (received[r["batch_file"], r["root_pos"]], r["batch_file"])
                is_open = known and known[-1][1] is None
                if stated and stated != values[field] and not is_open:
                    known.append([by, None])
                elif stated and stated == values[field] and is_open:
                    known[-1][1] = by
    return [(i, field, n, *opened, *(settled or (None, None)))
            for (i, field), known in cases.items() for n, (opened, settled) in enumerate(known, 1)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_cases_match_a_loop(spark, data_root, tables):
    tables_dir, con = os.path.join(data_root, tables), duckdb.connect()
    docs = con.execute(f"SELECT batch_file, root_pos, doc, received_at FROM '{tables_dir}/pedigree_docs.parquet'").fetchall()
    registry = con.execute(f"SELECT animal_id, RGN, RGD, nome, sexo, dataNascimento FROM '{tables_dir}/registry_animals.parquet'").fetchall()
    expected = expected_cases(docs, registry)
    got = [tuple(r) for r in stream_jobs.divergence_cases(spark, tables_dir).collect()]
    assert len(expected) > 10
    assert_same_rows(got, expected, "divergence_cases")


def test_cases_do_not_depend_on_the_order_of_arrival(spark, scratch_dir):
    # Made-up documents of three animals that keep changing their minds; some are sent twice.
    rows = [(f"f{i % 5}.json", i, None, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i // 2),
             json.dumps({"Rgd": f"X{i % 3}", "Nome": "Ana ", "Sexo": "FMF"[i * i % 7 % 3], "DataNascimento": f"2020-01-0{1 + i * i % 5 % 2}"}))
            for i in range(60)]
    registry = [(i, None, f"X{i % 3}", "ANA", "F" if i else None, dt.datetime(2020, 1, 1), None, None) for i in range(4)]
    expected = expected_cases([(f, p, doc, at) for f, p, _, at, doc in rows], registry)
    assert max(case[2] for case in expected) > 3
    table = spark.createDataFrame(registry, schemas.REGISTRY)
    for name, parts in (("newest_first", [rows[30:], rows[:30] + rows[40:44]]), ("mixed", [rows[a::3] for a in range(3)])):
        source, out = (os.path.join(scratch_dir, name, part) for part in ("in", "out"))
        for part in parts:  # the stream stops after every file and goes on from its checkpoint
            spark.createDataFrame(part, schemas.PEDIGREE_DOCS).coalesce(1).write.mode("append").parquet(source)
            stream.start_divergence_cases(spark, source, table, out, 1).awaitTermination()
        assert_same_rows([tuple(r) for r in stream.divergence_cases(spark, out).collect()], expected, name)
