"""Groups of documents whose sets of word n-grams have a high Jaccard similarity, without comparing all pairs.

N-grams are put into one order, rarest first. Two sets that are similar enough share an n-gram in a short prefix of that
order, so only documents that meet there are candidates. Lengths, the positions of the shared n-gram and how the sets
spread over hash ranges rule out most of the rest, and what is left is compared exactly, once per pair.

Equal sets are handled as one. In a large group of near copies every document is first compared with the most central
one it meets; only documents that this leaves apart are compared with each other. No link between groups is lost, and
links within a group, which could not change the result, are not all listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdbook.llm.tables import drop_stored, join_shuffled, stored
from herdbook.llm.text_bytes import mix, text_groups, word_hashes
from herdbook.operators.graph import connected_components

#: Hash ranges in which the sets' sizes are compared before the sets themselves.
RANGES = 16
#: Share of all n-grams, in eighths, that a first look for sets with a possible partner takes in.
FIRST_LOOK = 3


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct n-grams; a shorter text has its whole word sequence as one."""
    hashes, firsts = word_hashes(data, offsets)
    step = np.uint64(0x9E3779B97F4A7C15)

    def joined(parts: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(parts[0]), len(parts), dtype=np.uint64)
        for part in parts:
            total = mix(total * step + part)
        return total

    whole = joined([hashes[k:len(hashes) - words + 1 + k] for k in range(words)]) if len(hashes) >= words else hashes[:0]
    sets = []
    for first, last in zip(firsts[:-1], firsts[1:], strict=True):
        if last - first >= words:
            sets.append(np.unique(whole[first:last - words + 1]))
        else:
            sets.append(joined(list(hashes[first:last, None])) if last > first else hashes[:0])
    return sets


def least_overlap(size: Column, percent: int) -> Column:
    """The smallest overlap that a set of this size can have with any set it is linked to."""
    return F.ceil(size * percent / 100)


def _sets_of(docs: DataFrame, words: int, eighths: int = 8) -> DataFrame:
    """``(key, set_id, n, hashes)`` for each row of ``docs(key, text)``: the n-grams whose hashes lie in the first eighths.

    Equal sets have equal ids. Sets, like n-grams, are told apart by 64-bit hashes.
    """
    limit = np.uint64((eighths << 61) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_groups(batch.column(1)):
                sets = shingle_sets(data, offsets, words)
                ids = np.frombuffer(b"".join(hashlib.blake2b(s.tobytes(), digest_size=8).digest() for s in sets), np.int64)
                sizes = np.array([len(s) for s in sets])
                sets = [s[:np.searchsorted(s, limit, "right")] for s in sets]
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:first + len(sets)], pa.array(ids), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))],
                    ["key", "set_id", "n", "hashes"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInArrow(run, f"key {kind}, set_id long, n long, hashes array<long>")


def _may_link(percent: int) -> Column:
    """Length, positional and suffix filters for rows that pair entries ``a_*`` and ``b_*`` of one n-gram."""
    both = F.col("a_n") + F.col("b_n")
    needed = F.ceil(both * percent / (100 + percent))
    apart = F.aggregate(F.zip_with("a_spread", "b_spread", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
    return ((100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
            & (F.least(F.col("a_n") - F.col("a_at"), F.col("b_n") - F.col("b_at")) >= needed)
            & (apart + F.col("a_alone") + F.col("b_alone") <= both - 2 * needed))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(src, dst)`` whose sets are similar enough, compared exactly."""
    def side(name: str, prefix: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("n").alias(f"{prefix}_n"), F.col("shared").alias(prefix))

    common = F.size(F.array_intersect("a", "b"))
    return (join_shuffled(join_shuffled(pairs, side("src", "a"), "src"), side("dst", "b"), "dst")
            .where((100 + percent) * common >= percent * (F.col("a_n") + F.col("b_n"))).select("src", "dst"))


def _groups_of(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("src").alias("a"), F.col("dst").alias("b"))).select(
        F.col("node").alias("set_id"), "component")


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links between different sets ``(set_id, n, hashes)``: enough of them to connect every group of linked sets.

    A set may be there several times; its n-grams then only come a little later in the common order.
    """
    entries = sets.select("set_id", "n", F.explode("hashes").alias("hash"))
    counts = entries.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1")
    ranked = join_shuffled(entries, counts, "hash").groupBy("set_id", "n").agg(
        F.transform(F.sort_array(F.collect_set(F.struct("times", "hash"))), lambda x: x["hash"]).alias("shared"))
    spread = F.transform(F.sequence(F.lit(0), F.lit(RANGES - 1)), lambda k: F.size(
        F.filter("shared", lambda x: x.bitwiseAND(RANGES - 1) == k)))
    ranked = stored(ranked.withColumn("spread", spread), "ranked-sets")

    # n-grams of one set alone come first in the order; they take places in the prefix but link nothing
    alone = F.col("n") - F.size("shared")
    prefix = F.slice("shared", F.lit(1), F.greatest(F.col("n") - least_overlap(F.col("n"), percent) + 1 - alone,
                                                    F.lit(0)).cast("int"))
    places = stored(ranked.select("set_id", "n", "spread", alone.alias("alone"), F.posexplode(prefix).alias("i", "hash"))
                    .select("hash", "set_id", "n", "spread", "alone", (F.col("alone") + F.col("i")).alias("at")), "prefixes")

    def entry(table: DataFrame, prefix: str, *more: str) -> DataFrame:
        return table.select("hash", *(F.col(c).alias(f"{prefix}_{c}") for c in ("set_id", "n", "at", "spread", "alone", *more)))

    central = places.groupBy("hash").agg(F.min(F.struct("alone", "set_id", "n", "at", "spread")).alias("c"),
                                         F.count("*").alias("times")).where("times > 1").select("hash", "c.*")
    pairs = (entry(places, "b").join(entry(central, "a"), "hash").where("a_set_id <> b_set_id").where(_may_link(percent))
             .select(F.col("a_set_id").alias("src"), F.col("b_set_id").alias("dst")).distinct())
    links = stored(_linked(pairs, ranked, percent), "links")

    groups = stored(_groups_of(links), "first-groups")
    grouped = join_shuffled(places, groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    grouped = stored(grouped, "grouped-prefixes")
    drop_stored(places, groups)
    mixed = grouped.groupBy("hash").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.min(F.struct("alone", "set_id", "component"))["component"].alias("main"))
    mixed = stored(mixed.where("low <> high").select("hash", "main"), "mixed-ngrams")
    open_places = stored(join_shuffled(grouped, mixed, "hash"), "open-prefixes")
    drop_stored(grouped, mixed)
    apart = entry(open_places.where("component <> main"), "a", "component")
    rest = (apart.join(entry(open_places, "b", "component", "main"), "hash").where("a_component <> b_component")
            .where((F.col("b_component") == F.col("b_main")) | (F.col("a_set_id") < F.col("b_set_id")))
            .where(_may_link(percent))
            .select(F.least("a_set_id", "b_set_id").alias("src"), F.greatest("a_set_id", "b_set_id").alias("dst"))
            .distinct())
    found = stored(links.unionByName(_linked(rest, ranked, percent)), "all-links")
    drop_stored(links, ranked, open_places)
    return found


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                  percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``, the smallest key of its group.

    Two documents are linked if their sets of ``words``-word n-grams (A-Z lower-cased) overlap in at least ``percent``
    percent of their union; groups are what links connect. A text without words has no n-grams and stays alone. A row
    without a key gets the group of an equal text that has one, else null. Other columns are not returned.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = stored(_sets_of(rows, words, FIRST_LOOK), "shingle-samples")
    named = stored(signed.select("key", "set_id", "n"), "document-sets")
    classes = stored(named.where("n > 0").groupBy("set_id", "n").agg(F.min("key").alias("key")), "distinct-sets")

    # A linked set lacks few of its partner's n-grams. If more of those seen here occur in no other set, it has no partner.
    entries = signed.select("set_id", F.explode("hashes").alias("hash"))
    owners = entries.groupBy("hash").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last")).where("set_id = last")
    unshared = stored(owners.groupBy("set_id").agg(F.count("*").alias("unshared")), "unshared-ngrams")
    drop_stored(signed)
    chosen = join_shuffled(classes, unshared, "set_id", "left").where(
        F.coalesce("unshared", F.lit(0)) <= F.col("n") - least_overlap(F.col("n"), percent))
    texts = join_shuffled(rows, chosen.select("key").distinct(), "key", "left_semi")
    sets = stored(_sets_of(texts, words).drop("key"), "candidate-sets")

    links = similar_sets(sets, percent)
    linked = stored(join_shuffled(classes, _groups_of(links), "set_id"), "linked-sets")
    drop_stored(unshared, sets, links)
    smallest = linked.groupBy("component").agg(F.min("key").alias("component_id"))
    linked = linked.join(smallest, "component").select("set_id", "component_id")
    groups = join_shuffled(classes, linked, "set_id", "left").select("set_id", F.coalesce("component_id", "key").alias("component_id"))
    return join_shuffled(named, groups, "set_id", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
