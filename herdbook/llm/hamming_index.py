"""Approximate nearest neighbours by multi-index hashing.

Vectors are rotated, by a rotation learned to lose little when only signs are kept, and turned into binary codes. Codes
are split into substrings and each substring is indexed. Two codes within a Hamming radius must be close in at least one
substring (pigeonhole), so looking up the neighbourhood of each substring finds every code within the radius. Those are
ranked by their true distance.

The radius is learned too: it covers almost all true neighbours in a bounded sample. Neighbours in the whole table are
closer than in a sample, so recall is higher there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdbook.llm.tables import stored

#: Bits of a substring; its index has a list of rows for each of the 256 values.
SUBSTRING = 8
#: Vectors indexed together.
BLOCK_ROWS = 20_000


@dataclass(frozen=True)
class BinaryCoder:
    """Turns vectors into codes of ``rotation.shape[1]`` bits, packed into bytes; each byte is a substring."""

    center: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.center) @ self.rotation > 0, axis=1)


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def learn(sample: np.ndarray, neighbours: int, coverage: float = 0.99, steps: int = 40, seed: int = 0) -> BinaryCoder:
    """Learn rotation and radius from a sample of vectors, by iterative quantisation."""
    draw = np.random.default_rng(seed)
    size = sample.shape[1]
    bits = max(SUBSTRING, min(size, 128) // SUBSTRING * SUBSTRING)
    center = sample.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov((sample - center).T).reshape(size, size) if len(sample) > 1 else np.eye(size))
    axes = np.pad(axes[:, ::-1][:, :bits], ((0, 0), (0, max(0, bits - size))))
    flat = (sample - center) @ axes
    turn, _ = np.linalg.qr(draw.normal(size=(bits, bits)))
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    coder = BinaryCoder(center, axes @ turn, bits)
    codes, apart = coder.encode(sample), []
    for i in range(min(len(sample), 300)):
        true = distances(sample, sample[i])
        true[i] = np.inf
        nearest = np.argsort(true)[:min(neighbours, len(sample) - 1)]
        apart.append(np.bitwise_count(codes[nearest] ^ codes[i]).sum(axis=1))
    apart = np.concatenate(apart)
    return BinaryCoder(center, coder.rotation, int(np.quantile(apart, coverage)) if len(apart) else bits)


class SubstringIndex:
    """For every substring and value, the rows of a block of codes that have it."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(codes[self.order[:, k], k], np.arange(257)) for k in range(codes.shape[1])])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        reach = min(SUBSTRING, radius // len(code))
        met = np.zeros(len(self.codes), dtype=bool)
        for k, value in enumerate(code):
            values = flips(reach) ^ value
            lows, highs = self.starts[k, values], self.starts[k, values.astype(int) + 1]
            counts = highs - lows
            places = np.repeat(lows - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            met[self.order[places, k]] = True
        rows = np.flatnonzero(met)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def flips(reach: int) -> np.ndarray:
    """All bytes with at most ``reach`` bits set."""
    return np.array([sum(1 << b for b in bits) for n in range(reach + 1) for bits in combinations(range(SUBSTRING), n)],
                    dtype=np.uint8)


def search_block(coder: BinaryCoder, index: SubstringIndex, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                 queries: np.ndarray, count: int) -> pa.RecordBatch:
    """The ``count`` nearest rows of an indexed block for each query; where the radius holds fewer, it is widened."""
    found = []
    for query_id, query, code in zip(query_ids, queries, coder.encode(queries), strict=True):
        radius, own = coder.radius, (ids == query_id).sum()
        rows = index.within(code, radius)
        while len(rows) < count + own and radius < 8 * len(code):
            radius = min(8 * len(code), radius + len(code))
            rows = index.within(code, radius)
        rows = rows[ids[rows] != query_id]
        scores = distances(vectors[rows], query)
        best = np.lexsort((ids[rows], scores))[:count]
        found.append((np.full(len(best), query_id), ids[rows][best], scores[best]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not all zeros, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding",
                       count: int = 10, max_sample: int = 8000) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that ``queries`` selects, its ``count`` nearest other rows.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller key. Only the rotation and radius are
    learned from a sample, of at most ``max_sample`` rows chosen by a hash; every row is indexed. Vectors that are null,
    zero or not finite take no part, nor do rows without a key or of another length than most. Repeated rows count once.
    """
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).where(usable(F.col("vector")))
    rows = rows.where("vec_id is not null").distinct()
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    result = "query_id long, vec_id long, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total = sizes[0]
    rows = stored(rows.where(F.size("vector") == size), "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample).select("vector").toPandas()["vector"]
    coder = learn(np.stack(sample), count)
    blocks = -(-total // BLOCK_ROWS)
    columns = ["asks", "vec_id", "vector"]
    indexed = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), *columns[1:])
    asked = rows.where("asks").select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), *columns)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's vectors come first and are indexed once; its queries follow."""
        block, held, index = None, [], None
        for batch in filter(len, batches):
            of, asks, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(3))
            vectors = batch.column(3).flatten().to_numpy().reshape(-1, size)
            edges = np.flatnonzero((of[1:] != of[:-1]) | (asks[1:] != asks[:-1])) + 1
            for first, last in pairwise([0, *edges.tolist(), len(of)]):
                if of[first] != block:
                    block, held, index = of[first], [], None
                if not asks[first]:
                    held.append((ids[first:last], vectors[first:last]))
                elif held:
                    if index is None:
                        held = [tuple(np.concatenate(part) for part in zip(*held, strict=True))]
                        index = SubstringIndex(coder.encode(held[0][1]))
                    yield search_block(coder, index, *held[0], ids[first:last], vectors[first:last], count)

    found = indexed.unionByName(asked).repartition("block").sortWithinPartitions("block", "asks").mapInArrow(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
