"""Worked examples: a small pedigree, a small registry, and edge cases of each rule.

All rows are invented for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from herdbook.functions import format_date_br, format_date_iso, normalize_text, parse_date, shift_year
from herdbook.operators import cleaning, hierarchy, perturb, reconcile
from herdbook.operators.hierarchy import ORDER
from herdbook.plans import importer
from herdbook.sources import documents, sinks

DOCS_SCHEMA = "batch_file string, root_pos bigint, registered_at timestamp_ntz, received_at timestamp_ntz, doc string"
REGISTRY_SCHEMA = ("animal_id bigint, RGN string, RGD string, nome string, sexo string, dataNascimento timestamp_ntz, "
                   "paiId string, maeId string")

SMALL_PEDIGREE = [
    {"Rgd": "X1", "Rgn": "N1", "Nome": " estrela ", "Sexo": "f", "DataNascimento": "2022-03-10T00:00:00",
     "Pai": {"Rgd": "X2", "Nome": "Trovão", "Sexo": "M", "DataNascimento": "2016-02-29T00:00:00"},
     "Mae": {"Nome": "Sem registro", "Sexo": "F", "DataNascimento": "2017-05-01T00:00:00",
             "Pai": {"Rgd": "", "Rgn": "N4", "Nome": "Barão", "Sexo": "M", "DataNascimento": "2010-07-15T00:00:00"}}},
    None,
    {},
    {"Rgd": "X2", "Nome": "Outro nome", "Sexo": "M", "DataNascimento": "2016-02-29T00:00:00",
     "Pai": {"Rgd": "X5", "Nome": "Oculto", "Sexo": "M", "DataNascimento": "2009-01-01T00:00:00"},
     "Mae": {"Rgd": "X6", "Nome": "Perdida", "Sexo": "F", "DataNascimento": "2009-02-02T00:00:00"}},
    {"Rgd": "X7", "Nome": "Lua", "Sexo": None, "DataNascimento": "2021-11-30T00:00:00",
     "Pai": {"Rgd": "X5", "Nome": "Visível", "Sexo": "M", "DataNascimento": "2009-01-01T00:00:00"},
     "Mae": {"Rgd": "X8", "Nome": "Sem data", "Sexo": "F", "DataNascimento": "2015-02-30T00:00:00"}},
    {"Rgn": "", "Nome": "gêmea", "Sexo": "F", "DataNascimento": "2019-04-04T00:00:00"},
    {"Rgn": "", "Nome": "GÊMEA ", "Sexo": "F", "DataNascimento": "2019-04-05T00:00:00"},
    {"Rgn": "nan", "Nome": "Fantasma", "Sexo": "M", "DataNascimento": "2018-08-08T00:00:00"},
]

EXPECTED_STAGING = [
    ("N1", "X1", "ESTRELA", "F", dt.datetime(2022, 3, 10), "X2", None, "X1"),
    (None, "X2", "TROVÃO", "M", dt.datetime(2016, 2, 29), None, None, "X2"),
    ("N4", None, "BARÃO", "M", dt.datetime(2010, 7, 15), None, None, "N4"),
    (None, "X7", "LUA", "", dt.datetime(2021, 11, 30), "X5", "X8", "X7"),
    (None, "X5", "VISÍVEL", "M", dt.datetime(2009, 1, 1), None, None, "X5"),
    ("", None, "GÊMEA", "F", dt.datetime(2019, 4, 4), None, None, ""),
]


def _docs(spark, elements, name="small.json"):
    rows = [(name, i, None, dt.datetime(2025, 1, 1), json.dumps(e, ensure_ascii=False)) for i, e in enumerate(elements)]
    return spark.createDataFrame(rows, DOCS_SCHEMA)


@pytest.fixture(scope="module")
def small_docs(spark):
    # A re-sent copy of element 4 must count once.
    docs = _docs(spark, SMALL_PEDIGREE)
    return docs.unionByName(docs.where("root_pos = 4"))


@pytest.fixture(scope="module")
def small_master(spark):
    rows = [(1, "N1", "X1", "ESTRELA", "F", dt.datetime(2020, 3, 10), None, None),
            (2, None, "X2", "TROVÃO", "F", dt.datetime(2016, 2, 29), None, None),
            (3, "N4", None, "BARÃO", "F", dt.datetime(2008, 7, 15), None, None),
            (4, None, "X5", "VISÍVEL", "M", dt.datetime(2009, 1, 1), None, None),
            (5, None, "X9", "ANTIGA", "F", dt.datetime(2001, 1, 1), None, None)]
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)


def test_small_pedigree_counts(spark, small_docs):
    occ = importer.flatten_documents(small_docs)
    assert occ.count() == 13
    assert hierarchy.first_occurrence(occ).count() == 11
    kept = hierarchy.prune_repeats(occ)
    assert kept.count() == 10
    names = {r["Nome"] for r in occ.join(kept, ORDER, "left_semi").collect()}
    assert "Perdida" not in names and "Visível" in names and "Oculto" not in names


def test_small_pedigree_staging(spark, small_docs):
    flat = importer.flat_records_from_documents(small_docs)
    staged = cleaning.clean_records(flat, ORDER, keep_order=True)
    rows = [tuple(r)[3:] for r in staged.orderBy(*ORDER).collect()]
    assert rows == EXPECTED_STAGING
    identified = cleaning.require_identifier(flat.withColumn("RGD", F.nullif("RGD", F.lit(""))))
    assert cleaning.invalid_date_count(identified).first()["invalid_dates"] == 1


def test_import_is_idempotent(spark, small_docs, small_master, scratch_dir):
    registry = f"{scratch_dir}/registry"
    small_master.write.parquet(registry)
    first = importer.import_and_reconcile(small_docs, registry, f"{scratch_dir}/staging", f"{scratch_dir}/reports")
    assert first.added == 2
    assert spark.read.parquet(registry).count() == 7
    second = importer.import_and_reconcile(small_docs, registry, f"{scratch_dir}/staging", f"{scratch_dir}/reports")
    assert second.added == 0
    assert spark.read.parquet(registry).count() == 7
    assert sorted(map(tuple, first.divergences.collect())) == sorted(map(tuple, second.divergences.collect()))
    ids = [r["animal_id"] for r in spark.read.parquet(registry).collect()]
    assert len(ids) == len(set(ids))
    reports = spark.read.option("header", "true").csv(f"{scratch_dir}/reports/*/Resumo").collect()
    assert len(reports) == 6


def test_report_sink_writes_nothing_without_divergences(spark, small_docs, scratch_dir):
    empty = reconcile.divergence_rows(importer.stage_documents(small_docs),
                                      spark.createDataFrame([], REGISTRY_SCHEMA))
    assert sinks.report_sink(empty, f"{scratch_dir}/reports").count() == 0
    import os
    assert not os.path.exists(f"{scratch_dir}/reports")


def test_rejected_files(spark):
    good = _docs(spark, [{"Rgd": "A"}], "a.json")
    upper = _docs(spark, [{"Rgd": "B"}], "a.JSON")
    broken = spark.createDataFrame([("c.json", 0, None, dt.datetime(2025, 1, 1), '{"Rgd": "C"'),
                                    ("c.json", 1, None, dt.datetime(2025, 1, 1), '{"Rgd": "D"}')], DOCS_SCHEMA)
    docs = good.unionByName(upper).unionByName(broken)
    accepted_files = {r["batch_file"]: r["file_accepted"] for r in documents.json_scan(docs).collect()}
    assert accepted_files == {"a.json": True, "a.JSON": False, "c.json": False}
    assert {r["Rgd"] for r in importer.flatten_documents(docs).collect()} == {"A"}


def test_deep_tree_is_flattened_completely(spark):
    node = {"Rgd": "D10", "Nome": "fundo"}
    for depth in range(9, -1, -1):
        node = {"Rgd": f"D{depth}", "Nome": f"n{depth}", "Pai": node, "Mae": {}}
    occ = importer.flatten_documents(_docs(spark, [node]))
    assert occ.count() == 11
    assert occ.agg(F.max("depth")).first()[0] == 10


def test_nodes_with_few_or_odd_fields(spark):
    """Elements made up for the test: which parents count as animals, and how missing names enter their keys."""
    nodes = [{"Raca": "x"}, {"Nome": None}, {"Rgn": "A", "Pai": {}, "Mae": "x"}, {"Rgn": "B", "Pai": {"Rgn": None}, "Mae": [1]}]
    docs = spark.createDataFrame([("a.json", i, None, None, json.dumps(n)) for i, n in enumerate(nodes)], DOCS_SCHEMA)
    rows = hierarchy.flatten_documents(docs).select("root_pos", "path", "visit_key").collect()
    assert sorted(map(tuple, rows)) == [(0, "", "TEMP_SEM_NOME_"), (1, "", "TEMP_None_"), (2, "", "A"), (3, "", "B"),
                                        (3, "0", "TEMP_SEM_NOME_")]


def test_only_repeated_elements_are_searched_for_copies(spark, monkeypatch):
    """Documents made up for the test; one was sent three times."""
    docs = spark.createDataFrame([("a.json", i, None, None, json.dumps({"Rgn": str(i), "Pai": {"Rgn": "P"}}))
                                  for i in (0, 1, 1, 1, 2)], DOCS_SCHEMA)
    repeated, count = hierarchy._repeated_elements(docs)
    assert count == repeated.count() == 1
    expected = [(i, path) for i in range(3) for path in ("", "0")]
    for most in (hierarchy.MOST_REPEATED, 0):
        monkeypatch.setattr(hierarchy, "MOST_REPEATED", most)
        scan = hierarchy.scan_documents(docs)
        assert sorted(map(tuple, scan.occurrences.select("root_pos", "path").collect())) == expected
        assert scan.elements.count() == 3


def test_parse_date_cases(spark):
    values = ["2020-05-17", "2020-05-17T08:30:00.250-03:00", "2020-05-17 08:30", "2020-05-17T08:30:00Z",
              "2015-02-30T00:00:00", "0001-01-01T00:00:00", "17/05/2020", "", None, "not-a-date",
              "2020-05-17T24:00:00", " 2020-05-17", "2020-05-17T08:30:00.1234567"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [dt.datetime(2020, 5, 17), dt.datetime(2020, 5, 17, 8, 30, 0, 250000), dt.datetime(2020, 5, 17, 8, 30),
                   dt.datetime(2020, 5, 17, 8, 30), None, None, None, None, None, None, None, None,
                   dt.datetime(2020, 5, 17, 8, 30, 0, 123456)]


def test_normalize_text_cases(spark):
    values = ["\tação ", None, " m", "f ", " GÊMEA ", "a  b", "straße", "\x1cx\x1f"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(normalize_text("s")).collect()]
    assert got == ["AÇÃO", "", "M", "F", "GÊMEA", "A  B", "STRASSE", "X"]
    assert got == [("" if v is None else v).strip().upper() for v in values]


def test_shift_and_format(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 5, 17, 8, 30, 0, 250000),), (dt.datetime(2020, 2, 29),), (None,)],
                               "t timestamp_ntz")
    got = df.select(shift_year("t").alias("s"), format_date_br("t").alias("br"), format_date_iso("t").alias("iso")).collect()
    assert got[0]["s"] == dt.datetime(2022, 5, 17, 8, 30, 0, 250000)
    assert got[1]["s"] is None and got[2]["s"] is None
    assert (got[0]["br"], got[0]["iso"]) == ("17/05/2020", "2020-05-17T08:30:00")


def test_visit_keys_of_unidentified_nodes(spark):
    elements = [{"Sexo": "M"}, {"Nome": None, "DataNascimento": None}, {"Rgd": " ", "Rgn": "N1"},
                {"Rgd": 7}, {"Rgn": "7", "Nome": "later"}]
    occ = importer.flatten_documents(_docs(spark, elements)).orderBy("root_pos")
    assert [r["visit_key"] for r in occ.collect()] == ["TEMP_SEM_NOME_", "TEMP_None_None", " ", "7", "7"]
    assert hierarchy.prune_repeats(occ).count() == 4


def test_perturbation_rules_at_full_rate(spark):
    elements = [{"DataNascimento": "2020-05-17", "Sexo": "F", "Pai": {"DataNascimento": "2000-01-01", "Sexo": "M"}},
                {"DataNascimento": "2020-05-17T08:30:00.250-03:00", "Sexo": "M"},
                {"DataNascimento": "2020-02-29T00:00:00", "Sexo": "f"},
                {"DataNascimento": "not-a-date", "Sexo": "X"},
                {"DataNascimento": "", "Sexo": ""},
                {"DataNascimento": None, "Sexo": None, "Nome": "Ção"}]
    docs = _docs(spark, elements)
    dates = {r["root_pos"]: (r["new_value"], r["status"]) for r in perturb.perturb_dates(docs, rate=1.0).collect()}
    assert dates[0] == ("2022-05-17T00:00:00", "changed")
    assert dates[1] == ("2022-05-17T08:30:00", "changed")
    assert dates[2] == ("2020-02-29T00:00:00", "failed")
    assert dates[3] == ("not-a-date", "failed")
    assert dates[4][1] == "unchanged" and dates[5][1] == "unchanged"
    sexes = {r["root_pos"]: (r["new_sex"], r["changed"]) for r in perturb.perturb_category(docs, rate=1.0).collect()}
    assert [sexes[i] for i in range(6)] == [("M", True), ("F", True), ("F", True), ("F", True), ("", False), (None, False)]
    altered = {r["root_pos"]: json.loads(r["doc"]) for r in
               perturb.inject_divergences(docs, date_rate=1.0, sex_rate=1.0).collect()}
    assert altered[0]["Pai"] == elements[0]["Pai"]
    assert altered[0]["DataNascimento"] == "2022-05-17T00:00:00" and altered[0]["Sexo"] == "M"
    assert altered[5] == elements[5]


def test_empty_input_imports_nothing(spark, small_master, scratch_dir):
    registry = f"{scratch_dir}/registry"
    small_master.write.parquet(registry)
    empty = spark.createDataFrame([], DOCS_SCHEMA)
    result = importer.import_and_reconcile(empty, registry, f"{scratch_dir}/staging", f"{scratch_dir}/reports")
    assert result.added == 0 and result.divergences.count() == 0 and result.staging.count() == 0
    assert spark.read.parquet(registry).count() == 5
