"""Work that has to stay spread over tasks, however small its tables look."""

import datetime as dt
import json
import os
from functools import reduce

from herdbook.operators import hierarchy, profiling
from herdbook.plans import importer
from herdbook.sources import sinks


def divergences_of_runs(spark, runs):
    """Divergences made up for the test, one for each of some files."""
    day = dt.date(2020, 1, 1)
    return spark.createDataFrame(
        [(f"A{i}", "LUA", day, "F", day, "M", 0, 1, "Sexo", f"{i}.json") for i in runs],
        "Identificador string, nome string, DataNascimento_Banco date, Sexo_Banco string, DataNascimento_Importacao date, "
        "Sexo_Importacao string, Divergencia_DataNascimento int, Divergencia_Sexo int, CamposDivergentes string, run string")


def test_reports_of_many_runs_are_written_by_many_tasks(spark, scratch_dir):
    rows = divergences_of_runs(spark, range(40))
    sinks.write_reports_by_run(rows, f"{scratch_dir}/reports")
    tasks = {}
    for folder, _, files in os.walk(f"{scratch_dir}/reports"):
        for file in files:
            if file.startswith("part-"):
                tasks.setdefault(os.path.basename(folder), []).append(file.split("-")[1])
    assert len(tasks) == 3
    assert all(len(parts) == 40 and len(set(parts)) > 1 for parts in tasks.values())


def test_written_reports_are_looked_up_once_for_several_calls(spark, scratch_dir, monkeypatch):
    out = f"{scratch_dir}/reports"
    sinks.write_reports_by_run(divergences_of_runs(spark, [0]), out)
    written = sinks.written_reports(spark, out)
    monkeypatch.setattr(sinks, "written_reports", None)  # any further look would fail
    for runs in ([0, 1], [2]):
        sinks.write_reports_by_run(divergences_of_runs(spark, runs), out, written)
    files = [folder for folder, _, names in os.walk(out) for name in names if name.startswith("part-")]
    assert len(files) == len(set(files)) == 9


def test_values_are_counted_only_for_animals_with_several_statements(spark):
    """Animals made up for the test."""
    nodes = spark.createDataFrame([("A", "x", "F"), ("A", "X ", "F"), ("B", "x", "F"), ("B", "x", "M"), ("B", "x", "M")],
                                  "Rgd string, Nome string, Sexo string").selectExpr(
        "*", "string(null) AS Rgn", "string(null) AS DataNascimento")
    conflicts = profiling.identifier_conflicts(nodes)
    assert [tuple(row) for row in conflicts.collect()] == [("B", 3, 1, 1, 2)]
    # Counting distinct values of several columns copies each row; the plan lists the last step first.
    plan = conflicts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("Window")


def test_later_pruning_rounds_read_only_what_is_unsettled(spark, monkeypatch):
    """Animals made up for the test: only E, first met below a repeated B, takes more than one round."""
    def animal(name, father=None):
        return {"Rgd": name, "Nome": name} | ({"Pai": father} if father else {})
    roots = [animal("A", animal("B", animal("C"))), animal("D", animal("B", animal("E"))), animal("E")]
    roots += [animal(f"X{i}", animal(f"Y{i}", animal(f"Z{i}"))) for i in range(100)]
    occ = importer.flatten_documents(spark.createDataFrame(
        [("a.json", i, json.dumps(root)) for i, root in enumerate(roots)], "batch_file string, root_pos long, doc string"))
    read, write = [], hierarchy.materialize_observed

    def recorded(df, *args, **metrics):
        read.append(spark.read.parquet(*df.inputFiles()).count())
        return write(df, *args, **metrics)
    monkeypatch.setattr(hierarchy, "materialize_observed", recorded)
    kept = {(row.root_pos, row.visit_key) for row in hierarchy.prune_repeats(occ).collect()}
    assert len(kept) == 305 and (2, "E") in kept and (1, "E") not in kept
    assert len(read) > 1 and all(rows < 10 for rows in read[1:])


def test_occurrences_are_not_shuffled_to_leave_out_rejected_files(spark):
    """Elements made up for the test, in more files than may be broadcast, one of them rejected."""
    docs = spark.createDataFrame([(f"{i * 7919 ** 4}.json{'' if i else '.bak'}", 0, f'{{"Rgd": "A{i}"}}') for i in range(2000)],
                                 "batch_file string, root_pos int, doc string")
    scan = hierarchy.scan_documents(docs)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")
    try:
        accepted = scan.accepted_occurrences()
        assert "BroadcastHashJoin" in accepted._jdf.queryExecution().executedPlan().toString()
        assert accepted.count() == 1999
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_documents_sent_once_are_not_shuffled_before_errors_are_planted(spark):
    """Elements made up for the test; one was sent twice."""
    docs = spark.createDataFrame([("a.json", i, "{}") for i in (0, 1, 1, 2)], "batch_file string, root_pos int, doc string")
    distinct = hierarchy.distinct_elements(docs)
    assert sorted(row["root_pos"] for row in distinct.collect()) == [0, 1, 2]
    # Only what follows the semi-join is grouped, so the copies are dropped on that side alone.
    plan = distinct._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftAnti") < plan.index("Aggregate") < plan.index("LeftSemi")


def test_fields_of_kept_animals_are_read_without_shuffling_all(spark, monkeypatch):
    """Animals made up for the test: each tree is deeper than one pass over the documents goes, and the last repeats the first."""
    def line(name):
        return {"Rgd": f"{name}0", "Pai": reduce(lambda father, i: {"Rgd": f"{name}{i}", "Pai": father}, range(9, 0, -1), {})}
    docs = [("a.json", i, json.dumps(line(name))) for i, name in enumerate([*(f"N{k}-" for k in range(50)), "N0-"])]
    occ = hierarchy.scan_documents(spark.createDataFrame(docs, "batch_file string, root_pos long, doc string")).occurrences
    assert occ.count() == 510
    expected = sorted(f"N{k}-{i}" for k in range(50) for i in range(10))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flat = hierarchy.flat_animal_records(occ)
        assert "Exchange hashpartitioning" not in flat._jdf.queryExecution().executedPlan().toString()
        assert sorted(row["RGD"] for row in flat.collect()) == expected
        monkeypatch.setattr(hierarchy, "MOST_WORDS", 0)
        assert sorted(row["RGD"] for row in hierarchy.flat_animal_records(occ).collect()) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
