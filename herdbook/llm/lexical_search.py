"""Ranked lexical search for many queries at once, which add up their common terms only once per document.

A score is a sum over a query's terms, and queries share many terms. So sets of terms that several queries have in common
are mined first and become nodes of a graph: a node's partial score is the sum of two others, queries add up what is left.
Each task then takes documents in blocks, computes every node once for all documents of a block, and keeps the best
documents of each query. Queries are taken in blocks too, each of which reads the documents anew.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdbook.llm.tables import join_stored, stored

#: Queries evaluated together; their distinct terms are sent to all tasks.
BLOCK_QUERIES = 1000
#: Partial scores (eight bytes each) held by a task.
CELLS = 4 << 20
#: Bytes of one text that are split at once.
SLICE = 4 << 20
#: Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def count_terms(text: str | None, known: dict[bytes, int] | None = None) -> tuple[int, Counter]:
    """The number of terms of a text, and how often it has each of the ``known`` ones (all without ``known``)."""
    data, total, counts, start = (text or "").encode().translate(TERM_BYTES), 0, Counter(), 0
    while start < len(data):
        end = data.find(b" ", start + SLICE)
        end = len(data) if end < 0 else end
        terms = data[start:end].split()
        total += len(terms)
        counts.update(terms if known is None else filter(known.__contains__, terms))
        start = end
    return total, counts


def share_sums(queries: list[list[int]], nodes: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Find sums that queries have in common.

    Each query is a list of different nodes to add up, numbered below ``nodes``. Returns new nodes, each the sum of two
    earlier ones, and the queries in terms of old and new nodes. Common nodes come first in a query, so that those of
    queries with a common set stand side by side; neighbours that occur in several queries are merged, round by round.
    """
    common = Counter(node for query in queries for node in query)
    queries = [sorted(query, key=lambda node: (-common[node], node)) for query in queries]
    sums: dict[tuple[int, int], int] = {}
    while True:
        times = Counter(pair for query in queries for pair in pairwise(query))
        if max(times.values(), default=0) < 2:
            return list(sums), queries
        merged = []
        for query in queries:
            left, at = [], 0
            while at < len(query):
                pair = tuple(query[at:at + 2])
                if times[pair] > 1 and times[pair] >= times[tuple(query[at + 1:at + 3])]:
                    left.append(sums.setdefault(pair, nodes + len(sums)))
                    at += 2
                else:
                    left.append(query[at])
                    at += 1
            merged.append(left)
        queries = merged


@dataclass(frozen=True)
class QueryBlock:
    """Queries as sums over a graph whose first nodes are ``leaf_times`` occurrences of the term ``leaf_terms``."""

    ids: np.ndarray
    known: dict[bytes, int]
    leaf_terms: np.ndarray
    leaf_times: np.ndarray
    sums: list[tuple[int, int]]
    queries: list[list[int]]

    @classmethod
    def of(cls, counts: dict[int, dict[bytes, int]]) -> QueryBlock:
        known = {term: i for i, term in enumerate(sorted(set().union(*counts.values())))}
        leaves: dict[tuple[int, int], int] = {}
        queries = [[leaves.setdefault((known[term], times), len(leaves)) for term, times in sorted(query.items())]
                   for query in counts.values()]
        sums, queries = share_sums(queries, len(leaves))
        terms, times = np.array(list(leaves), np.int64).reshape(-1, 2).T
        return cls(np.array(list(counts), np.int64), known, terms, times, sums, queries)

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Scores of all queries (rows) for some documents, from the value of each term (rows) in each of them."""
        leaves = len(self.leaf_terms)
        partial = np.empty((leaves + len(self.sums), values.shape[1]), np.int64)
        partial[:leaves] = values[self.leaf_terms] * self.leaf_times[:, None]
        for node, (left, right) in enumerate(self.sums, leaves):
            np.add(partial[left], partial[right], out=partial[node])
        return np.stack([partial[query].sum(axis=0) for query in self.queries])


class BestDocuments:
    """The best documents of each query among those seen so far: highest score first, then smallest id."""

    def __init__(self, queries: int, count: int):
        self.count = count
        self.least = np.ones(queries, np.int64)
        self.query, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        query, place = np.nonzero(scores >= self.least[:, None])
        self.score = np.concatenate([self.score, scores[query, place]])
        self.query, self.doc = np.concatenate([self.query, query]), np.concatenate([self.doc, docs[place]])
        order = np.lexsort((self.doc, -self.score, self.query))
        ranked = self.query[order]
        rank = np.arange(len(order)) - np.searchsorted(ranked, ranked)
        last = order[rank == self.count - 1]
        self.least[self.query[last]] = self.score[last]
        kept = order[rank < self.count]
        self.query, self.doc, self.score = self.query[kept], self.doc[kept], self.score[kept]


def _documents_with_counts(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``(doc, n, terms, times)``: the number of terms of each document, and its counts of the known ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [count_terms(text.as_py(), known) for text in batch.column(1)]
            ends = pa.array(np.cumsum([0, *(len(found) for _, found in counted)]), pa.int32())
            terms = pa.array([known[term] for _, found in counted for term in found], pa.int32())
            times = pa.array([n for _, found in counted for n in found.values()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in counted], pa.int64()), pa.ListArray.from_arrays(ends, terms),
                 pa.ListArray.from_arrays(ends, times)], ["doc", "n", "terms", "times"])

    return docs.mapInArrow(run, "doc long, n long, terms array<int>, times array<long>")


def _best_of_block(docs: DataFrame, block: QueryBlock, count: int) -> DataFrame:
    """``(query, doc, score)``: the best documents of each query within each part of the table, so the overall best too."""
    counted = stored(_documents_with_counts(docs, block.known), "term-counts")
    documents, terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(block.known), np.int64)
    for term, found in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * found + 1)))
    width = max(1, CELLS // (len(block.known) + len(block.leaf_terms) + len(block.sums) + len(block.ids)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(len(block.ids), count)
        for batch in batches:
            for first in range(0, len(batch), width):
                ids, n, found, times = batch.slice(first, width).columns
                place = np.repeat(np.arange(len(ids)), found.value_lengths())
                found, times = found.flatten().to_numpy(), times.flatten().to_numpy()
                size = 75 + 25 * n.to_numpy() * documents // terms
                values = np.zeros((len(weights), len(ids)), np.int64)
                values[found, place] = weights[found] * (1_000_000_000 * times // (1000 * times + 12 * size[place]))
                best.add(ids.to_numpy(), block.scores(values))
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids[best.query]), pa.array(best.doc), pa.array(best.score)], ["query", "doc", "score"])

    return counted.where("doc is not null and size(terms) > 0").mapInArrow(run, "query long, doc long, score long")


def search(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query_key: str = "item_id",
           query_text: str = "text", count: int = 20) -> DataFrame:
    """The ``count`` best documents for each query: ``(query_key, rank, key, score)``.

    A term adds its weight, which is higher the fewer documents have it, times a share that grows with its occurrences in
    the document and shrinks with the document's length; a term that a query repeats counts as often. All is in whole
    numbers. Only scores above 0 are returned; equal ones rank by the smaller key, which must be a whole number. Null
    texts have no terms. Documents without a key count in the statistics but are not returned; those that are there
    several times are ranked several times. Equal rows of ``queries`` are one query, and so are all texts of one query
    key, null included: they are searched as one text.
    """
    spark = docs.sparkSession

    def all_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, texts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = reduce(lambda a, b: a + b, (count_terms(t)[1] for t in texts), Counter())
                yield pa.RecordBatch.from_arrays([pa.array([query] * len(found), pa.int64()), pa.array(list(found), pa.binary()),
                                                  pa.array(list(found.values()), pa.int64())], ["query", "term", "times"])

    asked = queries.select(F.col(query_key).alias("name"), F.col(query_text).alias("text")).groupBy("name").agg(
        F.sort_array(F.collect_set("text")).alias("texts"))
    asked = stored(asked.withColumn("query", F.monotonically_increasing_id()), "queries")
    terms = stored(asked.select("query", "texts").mapInArrow(all_terms, "query long, term binary, times long"), "query-terms")
    blocks = -(-asked.count() // BLOCK_QUERIES)
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    best = spark.createDataFrame([], "query long, doc long, score long")
    for number in range(blocks):
        counts: dict[int, dict[bytes, int]] = {}
        for query, term, times in terms.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == number).collect():
            counts.setdefault(query, {})[bytes(term)] = times
        if counts:
            best = best.unionByName(stored(_best_of_block(rows, QueryBlock.of(counts), count), "best-documents"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= count)
    return join_stored(ranked, asked.select("query", "name"), "query").select(
        F.col("name").alias(query_key), "rank", F.col("doc").alias(key), "score")
