"""Property: on random forests with many repeated animals, pruning equals the sequential walk.

The forests are made up for the test: a handful of identifiers (and some
unidentified nodes) reused at random, so repeats, hidden subtrees and late
winners all occur.
"""

import datetime as dt
import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute_force as bf
from compare import assert_same_rows
from herdbook.operators import hierarchy
from herdbook.plans import importer

IDS = ["A", "B", "C", "D", "E", "F", ""]


def nodes(depth):
    leaf = st.fixed_dictionaries({"Rgd": st.sampled_from(IDS), "Nome": st.sampled_from(["x", "y"])})
    if depth == 0:
        return leaf
    return st.fixed_dictionaries(
        {"Rgd": st.sampled_from(IDS), "Nome": st.sampled_from(["x", "y"])},
        optional={"Pai": nodes(depth - 1), "Mae": nodes(depth - 1)})


forests = st.lists(st.tuples(st.sampled_from(["a.json", "b.json"]), nodes(4)), min_size=1, max_size=8)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(forest=forests, partitions=st.sampled_from([1, 3, 8]))
def test_pruning_matches_sequential_walk(spark, forest, partitions):
    rows = [(f, i, None, dt.datetime(2025, 1, 1), json.dumps(n)) for i, (f, n) in enumerate(forest)]
    docs = spark.createDataFrame(rows, "batch_file string, root_pos bigint, registered_at timestamp_ntz, "
                                       "received_at timestamp_ntz, doc string")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        occ = importer.flatten_documents(docs)
        kept = hierarchy.prune_repeats(occ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    expected = bf.traverse([(f, i, d) for f, i, _, _, d in rows])
    assert_same_rows([tuple(r) for r in kept],
                     [(r["batch_file"], r["root_pos"], r["path"], r["visit_key"]) for r in expected], "prune")


def test_pruning_settles_long_chains_of_changes(spark):
    """Many made-up trees over few identifiers, so that winners displace each other over many rounds."""
    draw = random.Random(11)

    def tree(depth):
        node = {"Rgd": f"A{int(draw.paretovariate(0.6)) % 400}", "Nome": "x"}
        for parent in ("Pai", "Mae"):
            if depth and draw.random() < 0.7:
                node[parent] = tree(depth - 1)
        return node
    rows = [(f"{i % 7}.json", i, json.dumps(tree(6))) for i in range(500)]
    occ = importer.flatten_documents(spark.createDataFrame(rows, "batch_file string, root_pos long, doc string"))
    places = ["batch_file", "root_pos", "path", "visit_key"]
    assert_same_rows([tuple(r) for r in hierarchy.prune_repeats(occ).collect()],
                     [tuple(r[c] for c in places) for r in bf.traverse(rows)], "one run")
    expected = [tuple(r[c] for c in places) for n in range(7) for r in bf.traverse([d for d in rows if d[0] == f"{n}.json"])]
    assert_same_rows([tuple(r) for r in hierarchy.prune_repeats(occ, per_file=True).collect()], expected, "a run per file")
