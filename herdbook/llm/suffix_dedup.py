"""Removal of long byte strings that occur more than once in a corpus, by suffix order.

A suffix array of a whole corpus would need all its suffixes in one order. Here suffixes are first dealt into groups that
need no comparison with each other: a string of ``length`` bytes belongs to the smallest hash among its shorter
substrings ("anchor"), and equal strings have equal anchors. Neighbouring strings mostly share an anchor and travel
together as one stretch of text. Stretches whose anchor occurs once are done; equal stretches are handled as one. Where very
many different stretches share an anchor, they are cut in two: strings that also share what lies before the anchor, and
those that share what lies after it. Near copies thus fall into equal parts, until every group fits a task.

In each remaining group, all suffixes are sorted. Among suffixes that agree in ``length`` bytes, sorted by position, the
one before is the previous smaller position and proves an earlier match; the one after proves a later match. (These are
the longest-previous-factor and longest-next-factor arrays, cut at ``length``.)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdbook.llm.tables import fresh_name, join_shuffled, join_stored, stored
from herdbook.llm.text_bytes import gram_hashes, text_groups

#: Different stretches that may share an anchor before they are cut again.
GROUP_STRETCHES = 10_000
#: Suffixes sorted together by a task.
BLOCK_SUFFIXES = 60_000
RUNS = "array<struct<low:int,high:int>>"


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(to_right[:count], from_left[width - 1:width - 1 + count])


def anchor_length(length: int) -> int:
    return length * 5 // 8


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with the same anchor: (first start, number of starts, bytes before the anchor in the
    first string, anchor, content hash)."""
    anchor = anchor_length(length)
    if len(data) < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes, hash_range = gram_hashes(data, anchor)
    # The upper half of the hash decides, then the place, so equal strings have their anchor at the same place.
    lower = np.uint64((1 << 32) - 1)
    least = (sliding_minima(hashes & ~lower | np.arange(len(hashes), dtype=np.uint64), length - anchor + 1) & lower).astype(np.int64)
    crossing = np.zeros(len(data) + 1, dtype=np.int32)
    inner = offsets[1:-1]
    np.add.at(crossing, np.maximum(inner - length + 1, 0), 1)
    np.add.at(crossing, inner, -1)
    whole = np.append(np.cumsum(crossing)[:len(least)] == 0, False)
    begins = whole[:-1].copy()
    begins[1:] &= ~whole[:-2] | (least[1:] != least[:-1])
    ends = whole[:-1] & (np.append(begins[1:], True) | ~whole[1:])
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    return first, last - first + 1, least[first] - first, hashes[least[first]], hash_range(first, last + length)


def _stretches_of(docs: DataFrame, length: int, piece: int = 2 << 20) -> DataFrame:
    """All stretches of ``docs(key, version, text)``. Longer texts are read in pieces, so memory stays bounded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, data, offsets in text_groups(batch.column(2)):
                for low in range(0, max(1, len(data) - length + 1), piece):
                    high = min(len(data), low + piece + length - 1)
                    inside = offsets[(offsets > low) & (offsets < high)]
                    first, count, at, anchor, content = stretches(data[low:high], np.array([low, *inside, high]) - low, length)
                    text_of = np.searchsorted(offsets, first + low, "right") - 1
                    rows = pa.array(group + text_of)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), batch.column(1).take(rows),
                         pa.array((first + low - offsets[text_of]).astype(np.int32)), pa.array(count.astype(np.int32)),
                         pa.array(at.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                        ["key", "version", "start", "count", "at", "anchor", "content"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "version", "text").mapInArrow(
        run, f"key {kind}, version long, start int, count int, at int, anchor long, content long")


def matched_suffixes(texts: list[bytes], counts: np.ndarray, anchors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For the first ``counts[i]`` suffixes of each text, in order: whether an earlier and a later one agrees in
    ``length`` bytes. The texts are in order of position, and ``anchors`` says where in them their anchors are.

    Only suffixes with equally many bytes before the anchor can agree, so they are sorted in parts by that number.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    bases = np.concatenate([[0], np.cumsum([len(t) for t in texts])[:-1]])
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    windows, starts = np.lib.stride_tricks.sliding_window_view(data, length), np.repeat(bases, counts) + within
    before = np.repeat(anchors, counts) - within
    by_place, ends = np.argsort(before, kind="stable"), np.cumsum(np.bincount(before))
    earlier, later = np.zeros(len(starts), dtype=bool), np.zeros(len(starts), dtype=bool)
    first = 0
    while first < len(starts):
        last = ends[max(np.searchsorted(ends, first + BLOCK_SUFFIXES, "right") - 1, np.searchsorted(ends, first, "right"))]
        part = np.sort(by_place[first:last])
        heads = windows[starts[part]]
        order = np.argsort(heads.view(f"S{length}").ravel(), kind="stable")
        ranked, part = heads[order], part[order]
        agrees = (ranked[1:] == ranked[:-1]).all(axis=1)
        earlier[part[1:]] = agrees
        later[part[:-1]] = agrees
        first = last
    return earlier, later


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"low": int(a), "high": int(b)} for a, b in edges.reshape(-1, 2)]


def _match_groups(chosen: DataFrame, length: int) -> DataFrame:
    """Sort the suffixes of each group ``(anchor, content, place, count, at, stretch)`` and report their matches."""

    def compare(rows: list[dict]) -> pa.RecordBatch:
        counts = np.array([r["count"] for r in rows])
        earlier, later = matched_suffixes([r["stretch"] for r in rows], counts, np.array([r["at"] for r in rows]), length)
        cuts = np.cumsum(counts)[:-1]
        return pa.RecordBatch.from_pylist(
            [{"anchor": r["anchor"], "content": r["content"], "earlier": _runs(e), "matched": _runs(e | n)}
             for r, e, n in zip(rows, np.split(earlier, cuts), np.split(later, cuts), strict=True) if (e | n).any()],
            schema=pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("earlier", runs), ("matched", runs)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, suffixes, last = [], 0, None
        for batch in batches:
            for at in range(0, len(batch), 500):
                for row in batch.slice(at, 500).to_pylist():
                    if row["anchor"] != last and suffixes > BLOCK_SUFFIXES:
                        yield compare(held)
                        held, suffixes = [], 0
                    held.append(row)
                    suffixes, last = suffixes + row["count"], row["anchor"]
        if held:
            yield compare(held)

    runs = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))
    ordered = chosen.repartition("anchor").sortWithinPartitions("anchor", "place")
    return ordered.select("anchor", "content", "count", "at", "stretch").mapInArrow(
        run, f"anchor long, content long, earlier {RUNS}, matched {RUNS}")


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite the overlapping runs of each row."""
    for batch in batches:
        united = []
        for runs in batch.column(2):
            low, high = (np.asarray(runs.values.field(k)) for k in ("low", "high"))
            order = np.argsort(low, kind="stable")
            low, high = low[order], np.maximum.accumulate(high[order])
            apart = low[1:] > high[:-1]
            united.append([{"low": int(a), "high": int(b)} for a, b in zip(
                low[np.append(True, apart)], high[np.append(apart, True)], strict=True)])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(united, batch.schema.types[2])],
                                         batch.schema.names)


def version_of(text: Column) -> Column:
    """Tells apart texts that share a key."""
    return F.xxhash64(text)


def _with_bytes(kinds: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Distinct stretches with their bytes, each read from the text at its ``place``."""
    wanted = stored(kinds.groupBy("place.key", "place.version").agg(F.collect_list(
        F.struct("place", "anchor", "content", "count", "at")).alias("wanted")), "wanted-stretches")
    bytes_of = F.substring(F.col("text").cast("binary"), F.col("w.place.start") + 1, F.col("w.count") + length - 1)
    chosen = (join_shuffled(texts, wanted, ["key", "version"]).select("text", F.explode("wanted").alias("w"))
              .select("w.*", bytes_of.alias("stretch")))
    return stored(chosen.dropDuplicates(["anchor", "content"]), "stretch-texts")


def _cut(kinds: DataFrame, core: int, more: int, length: int) -> DataFrame:
    """Cut stretches, all of whose strings have ``core`` bytes in common, so that they have ``more`` bytes more in common.

    Strings with enough bytes before the core share those before it, the others share those after it. Equal strings stay
    in groups with the same new anchor. Returns ``(anchor, content, parts)``.
    """
    leading = F.greatest(F.least(F.col("at") - more + 1, F.col("count")), F.lit(0))

    def part(side: str, shift: Column, count: Column, at: Column) -> Column:
        shared = F.substring("stretch", shift + at + 1, F.lit(core + more))
        content = F.substring("stretch", shift + 1, count + length - 1)
        return F.struct(shift.alias("shift"), count.alias("count"), at.alias("at"),
                        F.xxhash64(F.lit(side), "anchor", shared).alias("anchor"), F.xxhash64(content).alias("content"))

    parts = F.array(part("before", F.lit(0), leading, F.col("at") - more),
                    part("after", leading, F.col("count") - leading, F.col("at") - leading))
    return kinds.select("anchor", "content", F.filter(parts, lambda p: p["count"] > 0).alias("parts"))


def _distinct_stretches(found: DataFrame, texts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The stretches, cut further where too many different ones share an anchor, and the different ones among them."""
    core = anchor_length(length)
    while True:
        kinds = stored(found.groupBy("anchor", "content", "count", "at").agg(
            F.count("*").alias("times"), F.min(F.struct("key", "version", "start")).alias("place")), "distinct-stretches")
        crowded = stored(kinds.groupBy("anchor").count().where(F.col("count") > GROUP_STRETCHES).select("anchor"), "crowded-anchors")
        if core == length or crowded.isEmpty():
            return found, kinds
        more = (length - core + 1) // 2
        parts = _cut(_with_bytes(join_stored(kinds, crowded, "anchor", "left_semi"), texts, length), core, more, length)
        cut = join_stored(found, stored(parts, "cut-stretches"), ["anchor", "content"]).select(
            "key", "version", "start", F.explode("parts").alias("part")).select(
            "key", "version", (F.col("start") + F.col("part.shift")).alias("start"), *[f"part.{c}" for c in ("count", "at", "anchor", "content")])
        found = stored(join_stored(found, crowded, "anchor", "left_anti").unionByName(cut), "repeated-stretches")
        core += more


def repeated_runs(docs: DataFrame, key: str, text: str, length: int, keep_first: bool) -> DataFrame:
    """``(key, version, runs)``: the byte ranges to remove, for every text that has any."""
    texts = docs.select(F.col(key).alias("key"), version_of(F.col(text)).alias("version"), F.col(text).alias("text"))
    found = stored(_stretches_of(texts, length), "stretches")
    repeated = stored(found.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor"),
                      "repeated-anchors")
    found = stored(join_shuffled(found, repeated, "anchor", "left_semi"), "repeated-stretches")
    found, kinds = _distinct_stretches(found, texts, length)
    groups = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    matches = _match_groups(_with_bytes(kinds.join(groups, "anchor"), texts, length), length)

    everything = F.array(F.struct(F.lit(0).alias("low"), F.col("count").alias("high")))
    matches = kinds.join(matches, ["anchor", "content"], "left").select(
        "anchor", "content", "place", F.when(F.col("times") > 1, everything).alias("copies"),
        F.coalesce("earlier" if keep_first else "matched", F.array().cast(RUNS)).alias("own"))
    matches = stored(matches.where("copies is not null or size(own) > 0"), "matches")
    mine = F.coalesce("copies", "own")
    if keep_first:
        mine = F.when(F.struct("key", "version", "start") == F.col("place"), F.col("own")).otherwise(mine)
    runs = F.transform(mine, lambda r: F.struct((F.col("start") + r["low"]).alias("low"),
                                                (F.col("start") + r["high"] + length - 1).alias("high")))
    runs = join_shuffled(found, matches, ["anchor", "content"]).select("key", "version", F.explode(runs).alias("run"))
    kind = docs.schema[key].dataType.simpleString()
    return runs.groupBy("key", "version").agg(F.collect_list("run").alias("runs")).mapInArrow(
        _merge_runs, f"key {kind}, version long, runs {RUNS}")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400,
                   keep_first: bool = True, runs_column: str = "removed_runs", kept_column: str = "kept_bytes") -> DataFrame:
    """Cut every string of ``length`` bytes that also starts elsewhere, in the same text or another.

    With ``keep_first``, the occurrence in the text with the smallest key (then at the smallest offset) stays; without,
    all go. Strings are judged on the input, not on what is left of it, and never cross texts. All columns stay;
    ``runs_column`` has the cut byte ranges and ``kept_column`` the remaining bytes (columns of these names are
    replaced). A null text counts as empty. Rows equal in key and text are copies of each other for ``keep_first=False``
    and one text otherwise. A missing key comes after all others.
    """
    version, name = fresh_name("version"), fresh_name("key")
    docs = docs.drop(runs_column, kept_column).withColumn(
        name, F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key")))
    found = stored(repeated_runs(docs, name, text, length, keep_first), "removed-runs")
    found = found.select(F.col("key").alias(name), F.col("version").alias(version), F.col("runs").alias(runs_column))
    joined = join_shuffled(docs.withColumn(version, version_of(F.col(text))), found, [name, version], "left").drop(version, name)
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return joined.withColumn(runs_column, F.coalesce(runs_column, F.array().cast(RUNS))).withColumn(
        kept_column, F.when(F.size(runs_column) == 0, data).otherwise(
            F.aggregate(kept_runs(F.col(runs_column), F.octet_length(data)), F.lit(b""), lambda done, r: F.concat(
                done, F.substring(data, r["low"] + 1, r["high"] - r["low"])))))


def kept_runs(runs: Column, size: Column) -> Column:
    """The byte ranges between the removed ones."""
    return F.transform(F.sequence(F.lit(0), F.size(runs)), lambda i: F.struct(
        F.coalesce(F.get(runs, i - 1)["high"], F.lit(0)).alias("low"), F.coalesce(F.get(runs, i)["low"], size).alias("high")))


def kept_text(docs: DataFrame, text: str = "text", runs_column: str = "removed_runs",
              kept_column: str = "kept_bytes") -> DataFrame:
    """The result of :func:`remove_repeats` with its text cut; a character that a cut has split goes altogether."""
    data = F.col(text).cast("binary")
    pieces = F.transform(kept_runs(F.col(runs_column), F.octet_length(data)), lambda r: F.regexp_replace(
        F.make_valid_utf8(F.substring(data, r["low"] + 1, r["high"] - r["low"]).cast("string")), "^�{1,3}|�$", ""))
    return docs.withColumn(text, F.when(F.size(runs_column) == 0, F.col(text)).otherwise(F.array_join(pieces, ""))).drop(
        runs_column, kept_column)
