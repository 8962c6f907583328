"""Streams stopped and restarted from their checkpoints neither lose nor repeat anything.

Documents arrive as three files; the first run sees one, the restarted run the
other two. The results must equal a single run over all three.
"""

import datetime as dt
import json
import os

import pytest

from compare import assert_same_rows
from herdbook.sources import schemas
from herdbook.streaming import documents as stream

# Made-up documents for the test, including a re-sent copy, a malformed element and a late registration.
ELEMENTS = [
    ("a.json", 0, {"Rgd": "X1", "Nome": "Ana", "Sexo": "F", "DataNascimento": "2020-01-01T00:00:00",
                   "Pai": {"Rgd": "S1", "Nome": "Touro"}}),
    ("a.json", 1, {"Rgd": "X2", "Nome": "Bia", "Sexo": "F", "DataNascimento": "2020-02-01T00:00:00",
                   "Pai": {"Rgd": "S1", "Nome": "Touro"}}),
    ("b.json", 0, {"Rgd": "X1", "Nome": "Ana", "Sexo": "M", "DataNascimento": "2020-01-01T00:00:00"}),
    ("b.json", 1, "{not json"),
    ("c.json", 0, {"Rgd": "X3", "Nome": "Cid", "Sexo": "M", "DataNascimento": "2019-05-05T00:00:00",
                   "Mae": {"Rgd": "X2", "Nome": "Bia"}}),
]
REGISTRY = [(1, None, "X1", "ANA", "F", dt.datetime(2020, 1, 2), None, None),
            (2, None, "X3", "CID", "M", dt.datetime(2019, 5, 5), None, None)]


def _rows():
    out = []
    for i, (f, p, e) in enumerate(ELEMENTS):
        registered = dt.datetime(2025, 1, 1) if i != 4 else dt.datetime(2024, 1, 1)
        doc = e if isinstance(e, str) else json.dumps(e)
        out.append((f, p, registered, dt.datetime(2025, 1, 2 + i), doc))
    return out


def _write_files(spark, folder, groups):
    rows = _rows()
    for name, files in groups:
        part = [r for r in rows if r[0] in files]
        if name == "first":
            part = part + [part[0]]  # a re-sent copy arrives in the same file
        spark.createDataFrame(part, schemas.PEDIGREE_DOCS).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def folders(scratch_dir):
    return {k: os.path.join(scratch_dir, k) for k in ("split_in", "split_out", "counts_out", "whole_in", "whole_out")}


def test_document_import_survives_a_restart(spark, folders):
    _write_files(spark, folders["whole_in"], [("first", {"a.json", "b.json", "c.json"})])
    stream.start_document_import(spark, folders["whole_in"], folders["whole_out"]).awaitTermination()
    _write_files(spark, folders["split_in"], [("first", {"a.json"})])
    stream.start_document_import(spark, folders["split_in"], folders["split_out"], 1).awaitTermination()
    _write_files(spark, folders["split_in"], [("rest", {"b.json"}), ("rest", {"c.json"})])
    stream.start_document_import(spark, folders["split_in"], folders["split_out"], 1).awaitTermination()
    whole = stream.imported_animals(spark, folders["whole_out"]).collect()
    split = stream.imported_animals(spark, folders["split_out"]).collect()
    assert_same_rows([tuple(r) for r in split], [tuple(r) for r in whole], "restarted import")
    assert {r["visit_key"] for r in whole} == {"X1", "S1", "X2", "X3"}
    assert spark.read.parquet(os.path.join(folders["split_out"], "quarantine")).count() == 1


def test_alerts_and_counts_survive_a_restart(spark, folders):
    registry = spark.createDataFrame(REGISTRY, schemas.REGISTRY)
    _write_files(spark, folders["split_in"], [("first", {"a.json"})])
    stream.start_divergence_alerts(spark, folders["split_in"], registry, folders["split_out"], 1).awaitTermination()
    stream.start_registration_counts(spark, folders["split_in"], folders["counts_out"], 1).awaitTermination()
    _write_files(spark, folders["split_in"], [("rest", {"b.json"}), ("rest", {"c.json"})])
    stream.start_divergence_alerts(spark, folders["split_in"], registry, folders["split_out"], 1).awaitTermination()
    stream.start_registration_counts(spark, folders["split_in"], folders["counts_out"], 1).awaitTermination()
    alerts = stream.alerts(spark, folders["split_out"]).select("batch_file", "root_pos", "identificador",
                                                              "date_flag", "sex_flag").collect()
    assert sorted(map(tuple, alerts)) == [("a.json", 0, "X1", 1, 0), ("b.json", 0, "X1", 1, 1)]
    counts = {r["day"]: r["documents"] for r in stream.registration_counts(spark, folders["counts_out"]).collect()}
    assert counts == {dt.date(2025, 1, 1): 3}
    late = stream.late_registrations(spark, folders["counts_out"]).collect()
    assert [(r["batch_file"], r["root_pos"]) for r in late] == [("c.json", 0)]


def _final_rows(spark, source, registry, out):
    stream.start_document_import(spark, source, out + "/import", 1).awaitTermination()
    stream.start_registration_counts(spark, source, out + "/counts", 1).awaitTermination()
    stream.start_divergence_alerts(spark, source, registry, out + "/alerts", 1).awaitTermination()
    results = (stream.imported_animals(spark, out + "/import"), stream.registration_counts(spark, out + "/counts"),
               stream.late_registrations(spark, out + "/counts"), stream.alerts(spark, out + "/alerts"))
    return [sorted(map(str, df.collect())) for df in results]


def test_order_and_delay_of_files_change_nothing(spark, scratch_dir):
    # Made-up documents over two years, some registered long before they arrive; every tenth is sent again at the end.
    rows = [(f"f{i % 7}.json", i, dt.datetime(2024, 1, 1) + dt.timedelta(days=18 * i - 40 * (i % 5 == 0)),
             dt.datetime(2024, 1, 2) + dt.timedelta(days=18 * i),
             json.dumps({"Rgd": f"X{i % 30}", "Nome": "Ana", "Sexo": "FM"[i % 2], "DataNascimento": "2020-01-01"}))
            for i in range(40)]
    rows += rows[::10]
    registry = spark.createDataFrame([(i, None, f"X{i}", "ANA", "F", dt.datetime(2020, 1, 1), None, None)
                                      for i in range(30)], schemas.REGISTRY)
    found = []
    for name, parts in (("whole", [rows]), ("newest_first", [rows[a:a + 11] for a in (33, 22, 11, 0)]),
                        ("mixed", [rows[a::4] for a in range(4)])):
        for part in parts:
            spark.createDataFrame(part, schemas.PEDIGREE_DOCS).coalesce(1).write.mode("append").parquet(
                os.path.join(scratch_dir, name, "in"))
        found.append(_final_rows(spark, os.path.join(scratch_dir, name, "in"), registry, os.path.join(scratch_dir, name)))
    assert found[0] == found[1] == found[2]
    assert [len(x) for x in found[0]] == [30, 32, 8, 20]
