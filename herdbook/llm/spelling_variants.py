"""Spelling variants: words that differ from a much more frequent word by one character.

A word with one error still has one half without it. So words are dealt into groups that share a half, and every group
is searched in an index over its words, written one after the other with delimiters. The index keeps the order of all
suffixes; the suffixes that start with a given string are one interval of ranks, which can be extended to the left by a
character. A search extends the exact half first, then the other, where it may leave the word once. To extend to the right
instead, words are reversed, so every group has the index for its direction.

A half that very many words share is cut again: the error is in one half of the rest, so the other half must agree too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdbook.llm.tables import stored

#: Characters indexed together, and words that may share a half before it is cut again.
GROUP_CHARACTERS, GROUP_WORDS = 500_000, 20_000
#: Different words counted by a task before it passes them on.
HELD_WORDS = 200_000


def count_words(docs: DataFrame, text: str = "text", letters: str = "a-zÀ-ÿ", shortest: int = 7,
                least: int = 2) -> DataFrame:
    """``(word, n)``: runs of ``letters`` (A-Z count as a-z) of ``shortest`` characters or more that occur ``least`` times or more.

    Null texts have none.
    """
    word = re.compile(f"[{letters}]{{{shortest},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for value in batch.column(0).drop_null().cast(pa.binary()):
                counts.update(word.findall(value.as_py().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= least)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. The last character must occur only there."""
    size, bits = len(text), int(text.max()).bit_length()
    known = 62 // bits
    padded, ranks = np.append(text, np.zeros(known, np.int64)), np.zeros(size, np.int64)
    for shift in range(known):
        ranks = ranks << bits | padded[shift:shift + size]
    while True:
        order = np.argsort(ranks, kind="stable")
        ranked = ranks[order]
        ranks[order] = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))
        if ranks[order[-1]] == size - 1:
            return order
        ranks = ranks * size + np.append(ranks[known:], np.zeros(min(known, size), np.int64))
        known *= 2


def near_pairs(words: list[str], asking: np.ndarray, exact: np.ndarray) -> np.ndarray:
    """Pairs of different words (by index) that one replaced or inserted character makes equal.

    Searched are the words ``asking``; their last ``exact`` characters must agree. A replacement is only found from the
    word whose character is smaller, an insertion only from the shorter word.
    """
    joined = "\0" + "\0".join(words) + "\0\U0010ffff"
    alphabet, text = np.unique(np.frombuffer(joined.encode("utf-32-le"), np.uint32), return_inverse=True)
    size, last = len(text), len(alphabet) - 1
    begins = np.flatnonzero(text == 0)
    order = suffix_order(text)
    before = text[order - 1]
    places = np.sort(before * (size + 1) + np.arange(size))

    def extend(character: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The rank that bounds the same suffixes once ``character`` is put before them."""
        return np.searchsorted(places, character * (size + 1) + rank)

    word, at = asking, begins[asking + 1]  # ``at`` is the next character to match; words are read backwards
    low, high, left = np.zeros(len(word), np.int64), np.full(len(word), size), exact + 1
    while (moving := np.flatnonzero(left)).size:
        character = text[at[moving]]
        low[moving], high[moving] = extend(character, low[moving]), extend(character, high[moving])
        at[moving] -= 1
        left[moving] -= 1

    strayed, pairs = np.empty((4, 0), np.int64), [np.empty((2, 0), np.int64)]
    while len(word) or strayed.shape[1]:
        # searches that have used their error must agree from there on
        character = text[strayed[1]]
        strayed = np.stack([strayed[0], strayed[1] - 1, extend(character, strayed[2]), extend(character, strayed[3])])
        alive = strayed[2] < strayed[3]
        done = alive & (character == 0)
        pairs.append(np.stack([strayed[0, done], np.searchsorted(begins, order[strayed[2, done]])]))
        strayed = strayed[:, alive & (character > 0)]

        # the others may use it now, on any character that some other word of their interval has next
        shared = high - low > 1
        word, at, low, high = word[shared], at[shared], low[shared], high[shared]
        node, of = np.unique(low * (size + 1) + high, return_inverse=True)
        first, count = node // (size + 1), node % (size + 1) - node // (size + 1)
        rows = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        edges = np.unique(np.repeat(np.arange(len(node)), count) * len(alphabet) + before[rows])
        start, next_character = edges // len(alphabet), edges % len(alphabet)
        choices = np.bincount(start, minlength=len(node))
        ahead = (extend(next_character, first[start]), extend(next_character, (first + count)[start]))
        search = np.repeat(np.arange(len(word)), choices[of])
        edge = np.repeat((np.cumsum(choices) - choices)[of] - np.cumsum(choices[of]) + choices[of], choices[of]) + np.arange(len(search))
        own, other = text[at[search]], next_character[edge]
        stray = np.stack([word[search], at[search], ahead[0][edge], ahead[1][edge]])
        inserted = stray[:, (other != own) & (other > 0) & (other < last)]
        replaced = stray[:, (other > own) & (own > 0) & (other < last)] - np.array([[0], [1], [0], [0]])
        strayed = np.concatenate([strayed, inserted, replaced], axis=1)

        character = text[at]
        inside = character > 0
        word, at, low, high, character = word[inside], at[inside] - 1, low[inside], high[inside], character[inside]
        low, high = extend(character, low), extend(character, high)
    return np.concatenate(pairs, axis=1)


def _search_groups(words: DataFrame) -> DataFrame:
    """``(word, n, size, parts, i, key)``: words with equal keys may differ only within part ``i``, which lies in one half.

    ``size`` is the length of the shorter word of the pairs looked for; in a longer word, part ``i`` has one character more.
    Parts are halves, and smaller where too many words share a half.
    """
    begin, end = F.expr("cast(size * i div parts as int)"), F.expr("cast(size * (i + 1) div parts as int)")
    key = F.xxhash64("size", "parts", "i", F.substring("word", F.lit(1), begin),
                     F.substring("word", F.length("word") - F.col("size") + end + 1, F.col("size") - end)).alias("key")

    def parts_of(rows: DataFrame, first: Column, parts: Column) -> DataFrame:
        i = F.explode(F.array(first, first + 1)).alias("i")
        return rows.select("word", "n", "size", parts.alias("parts"), i).select("*", key)

    size = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    rows, settled = parts_of(words.select("word", "n", size), F.lit(0), F.lit(2)), []
    while True:
        crowded = rows.where(end - begin > 1).groupBy("key").count().where(F.col("count") > GROUP_WORDS).select("key")
        crowded = stored(crowded, "crowded-halves")
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, [*settled, rows])
        settled.append(rows.join(crowded, "key", "left_anti").select(rows.columns))
        again = rows.join(crowded, "key", "left_semi")
        rows = stored(parts_of(again, 2 * F.col("i"), 2 * F.col("parts")), "cut-halves")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for all pairs of ``words(word, n)`` that differ by one inserted, deleted or replaced character.

    Every pair is there in both directions. The words must be different and not null.
    """
    groups = _search_groups(words)
    characters = words.agg(F.coalesce(F.sum(4 * F.length("word") + 4), F.lit(0))).first()[0]
    groups = groups.select("word", "n", (F.length("word") == F.col("size")).alias("asks"), (2 * F.col("i") >= F.col("parts")).alias("reverse"),
                           F.pmod("key", F.lit(-(-characters // GROUP_CHARACTERS) or 1)).alias("group"))

    def search(group: pa.Table) -> pa.Table:
        counts, asks, reverse = {}, set(), group["reverse"][0].as_py()
        for word, n, asking in zip(*(group[c].to_pylist() for c in ("word", "n", "asks")), strict=True):
            counts[word] = n
            if asking:
                asks.add(word)
        names = sorted(counts)
        sizes = np.array([len(name) for name in names])
        asking = np.array([i for i, name in enumerate(names) if name in asks], np.int64)
        exact = sizes[asking] // 2 if reverse else sizes[asking] - sizes[asking] // 2
        one, two = near_pairs([name[::-1] for name in names] if reverse else names, asking, exact)
        names, times = pa.array(names, pa.string()), pa.array([counts[name] for name in names], pa.int64())
        one, two = pa.array(np.append(one, two)), pa.array(np.append(two, one))
        return pa.table({"word": names.take(one), "n": times.take(one), "near": names.take(two), "near_n": times.take(two)})

    return groups.groupBy("group", "reverse").applyInArrow(search, "word string, n long, near string, near_n long").distinct()


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The word that each of ``words(word, n)`` is probably a misspelling of, if any.

    ``form`` is the most frequent word that differs by one character (the first in code-point order among equals), if it
    occurs at least ``times`` times as often, and ``form_n`` its count. ``root`` follows forms to the last, and is the word
    itself if it has no form. ``n_near`` counts all words that differ by one character. Repeated words are added up, rows
    with a null are left out. Other columns are not returned.
    """
    words = stored(words.select("word", "n").dropna().groupBy("word").agg(F.sum("n").alias("n")), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    fits = -F.col("best.order") >= times * F.col("n")
    near = stored(near.select("word", "n_near", F.when(fits, F.col("best.near")).alias("form"),
                              F.when(fits, -F.col("best.order")).alias("form_n")), "near-words")
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each step doubles how far a root lies from its word
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                  F.col("further").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
