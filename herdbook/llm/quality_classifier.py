"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either is measured on the line and its neighbours (share of capitals,
symbols, separators, repeated lines and so on); a transition weight makes neighbouring lines agree. Training takes the
label of a document for all its lines. A document's score is the mean probability of its lines being good, from the
forward-backward algorithm, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from herdbook.llm.text_bytes import SPACES, range_hashes, text_groups, word_ranges

#: Kinds of bytes that are counted in a line.
KINDS = {
    "space": b" \t\x0b\x0c\r", "upper": bytes(range(65, 91)), "digit": b"0123456789", "symbol": b"#*$%&<>@^~=_\\",
    "separator": b"|/{}[]", "mark": b"!?", "stop": b".,;:", "other": bytes(range(128, 256)),
}
_KIND_OF = np.full(256, len(KINDS), dtype=np.uint8)
for _number, _members in enumerate(KINDS.values()):
    _KIND_OF[list(_members)] = _number
#: Measures of one line; each is used for the line and for both neighbours.
MEASURES = len(KINDS) + 5
FEATURES = 3 * MEASURES + 1
#: Sequences longer than this are learned from and scored in pieces that overlap by OVERLAP lines, which keeps memory bounded.
PIECE, OVERLAP = 4096, 64


@dataclass(frozen=True)
class LineModel:
    """Weights for a line being good rather than bad, and for two neighbours being equal."""

    weights: np.ndarray
    agree: float
    center: np.ndarray
    scale: np.ndarray


#: Knows of nothing that speaks against a line.
UNTAUGHT = LineModel(np.append(np.zeros(FEATURES - 1), 50.0), 0.0, np.zeros(FEATURES), np.ones(FEATURES))


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with a word: (features, lengths in bytes, for each text the index of its first line).

    A text without such a line has none.
    """
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1][offsets[:-1] < offsets[1:]], breaks + 1)
    starts = starts[starts < len(data)]
    if not len(starts):
        return np.empty((0, FEATURES)), np.empty(0), np.zeros(len(offsets), dtype=np.int64)
    ends = np.append(starts[1:], len(data))
    solid = np.add.reduceat((~SPACES[data]).astype(np.int32), starts) > 0
    kinds = _KIND_OF[data]
    counts = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int32) for k in range(len(KINDS))], 1)[solid]
    starts, ends = starts[solid], ends[solid]
    trimmed = ends - (data[ends - 1] == 10)
    lengths = (trimmed - starts).astype(float)
    text_of = np.searchsorted(offsets, starts, "right") - 1
    word_starts, word_ends = word_ranges(data, offsets)
    hashes = range_hashes(data, np.append(starts, word_starts), np.append(trimmed, word_ends))
    _, same, times = np.unique(hashes[:len(starts)] ^ (text_of.astype(np.uint64) << np.uint64(40)),
                               return_inverse=True, return_counts=True)
    words = hashes[len(starts):]
    stutters = np.concatenate([[0], np.cumsum(np.append(False, words[1:] == words[:-1]))])
    first_words = np.searchsorted(word_starts, np.append(starts, len(data)))
    n_words = np.maximum(np.diff(first_words), 1)
    stutter_share = (stutters[first_words[1:]] - stutters[first_words[:-1]]) / n_words
    own = np.column_stack([counts / lengths[:, None], np.log(lengths) / 5, np.minimum(n_words, 20) / 20,
                           np.minimum(lengths / n_words, 30) / 10, times[same] > 1, stutter_share])
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = text_of[1:] == text_of[:-1]
    before[1:][joined] = own[:-1][joined]
    after[:-1][joined] = own[1:][joined]
    return (np.column_stack([own, before, after, np.ones(len(own))]), lengths,
            np.searchsorted(starts, offsets))


def marginals(evidence: np.ndarray, lengths: np.ndarray, agree: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over a batch of chains, one per row of ``evidence`` (log-odds for good, padded with zeros).

    Returns the log-odds of each line being good, and the probability that a line equals the one before it.
    """
    chains, steps = evidence.shape
    forward, backward = np.zeros((chains, steps)), np.zeros((chains, steps))

    def pass_on(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + agree, 0) - np.logaddexp(odds, agree)

    forward[:, 0] = evidence[:, 0]
    for t in range(1, steps):
        inside = t < lengths
        forward[:, t] = np.where(inside, pass_on(forward[:, t - 1]) + evidence[:, t], 0)
    for t in range(steps - 2, -1, -1):
        backward[:, t] = np.where(t + 1 < lengths, pass_on(backward[:, t + 1] + evidence[:, t + 1]), 0)
    equal = np.zeros((chains, steps))
    if steps > 1:
        left, right = forward[:, :-1], backward[:, 1:] + evidence[:, 1:]
        same = np.logaddexp(left + right, 0) + agree
        equal[:, 1:] = 1 / (1 + np.exp(np.clip(np.logaddexp(left, right) - same, -500, 500)))
    return forward + backward, equal


def _padded(values: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that start at ``firsts``, one per row, filled up with zeros."""
    filled = np.zeros((len(counts), counts.max()))
    for row, first, count in zip(filled, firsts, counts, strict=True):
        row[:count] = values[first:first + count]
    return filled


def pieces_of(firsts: np.ndarray) -> list[tuple[int, int]]:
    """First line and end of each piece of the texts that start at ``firsts``; pieces of one text overlap."""
    return [(s, min(s + PIECE + 2 * OVERLAP, last)) for first, last in pairwise(firsts.tolist())
            for s in range(first, max(first + 1, last - 2 * OVERLAP), PIECE) if last > first]


def fit(features: np.ndarray, firsts: np.ndarray, labels: np.ndarray, steps: int = 120, rate: float = 0.2,
        decay: float = 1e-3) -> LineModel:
    """Fit the field to lines whose label is that of their document, by gradient ascent on the log-likelihood.

    ``firsts`` holds the first line of each document, with the number of lines as last. Documents count equally,
    however long; the lines at the inner ends of a long one's pieces only inform their neighbours there. With documents of
    one label only, the model scores everything alike.
    """
    documents = np.count_nonzero(np.diff(firsts))
    starts, ends = np.array(pieces_of(firsts)).T
    counts, text_of = ends - starts, np.searchsorted(firsts, starts, "right") - 1
    # Half of each overlap belongs to either piece.
    own_starts = starts + np.where(starts > firsts[text_of], OVERLAP, 0)
    own_ends = ends - np.where(ends < firsts[text_of + 1], OVERLAP, 0)
    lines, labels = np.diff(firsts)[text_of], labels[text_of].astype(float)
    center, scale = features.mean(0), features.std(0)
    center[-1], scale[-1] = 0, 1
    scale[scale < 1e-6] = 1
    scaled = (features - center) / scale
    weights, agree = np.zeros(features.shape[1]), 0.0
    order = np.argsort(counts, kind="stable")
    places = [(np.arange(counts[part].max()) < counts[part][:, None], part)
              for part in np.array_split(order, max(1, len(order) // 512)) if len(part)]
    rows = np.concatenate([np.arange(s, e) for s, e in zip(starts[order], ends[order], strict=True)])
    owned = (rows >= np.repeat(own_starts[order], counts[order])) & (rows < np.repeat(own_ends[order], counts[order]))
    scaled, label = scaled[rows], np.repeat(labels[order], counts[order])
    share = owned / np.repeat(lines[order], counts[order])
    first_moment, second_moment = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        evidence, odds, apart, done = scaled @ weights, [], 0.0, 0
        for inside, part in places:
            padded, counted = np.zeros(inside.shape), np.zeros(inside.shape)
            padded[inside] = evidence[done:done + inside.sum()]
            counted[inside] = owned[done:done + inside.sum()]
            done += inside.sum()
            log_odds, equal = marginals(padded, inside.sum(1), agree)
            odds.append(log_odds[inside])
            apart += (((1 - equal) * counted)[:, 1:].sum(1) / lines[part]).sum()
        good = 1 / (1 + np.exp(-np.clip(np.concatenate(odds), -500, 500)))
        pull = (share * (label - good)) @ scaled / documents
        gradient = np.append(pull - decay * weights, apart / documents - decay * agree)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        move = rate * (first_moment / (1 - 0.9**step)) / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        weights, agree = weights + move[:-1], min(agree + move[-1], 3.0)
    return LineModel(weights, agree, center, scale)


def score_texts(model: LineModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Length-weighted mean probability of good lines for each text; a text without words scores 0."""
    features, lengths, firsts = line_features(data, offsets)
    scores, counts = np.zeros(len(offsets) - 1), np.diff(firsts)
    evidence = ((features - model.center) / model.scale) @ model.weights
    good = np.empty(len(evidence))
    pieces = pieces_of(firsts)
    pieces.sort(key=lambda p: (p[1] - p[0], p[0]))
    for at in range(0, len(pieces), 128):
        part = np.array(pieces[at:at + 128])
        padded = _padded(evidence, part[:, 0], part[:, 1] - part[:, 0])
        odds, _ = marginals(padded, part[:, 1] - part[:, 0], model.agree)
        for (first, last), row in zip(part, odds, strict=True):
            # a piece that continues another leaves the overlap's first half to it
            skip = OVERLAP if first not in firsts else 0
            good[first + skip:last] = 1 / (1 + np.exp(-np.clip(row[skip:last - first], -500, 500)))
    full = counts > 0
    if full.any():
        starts = firsts[:-1][full]
        scores[full] = np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts)
    return np.clip(scores, 0, 1)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          usable: Column | None = None, max_documents: int = 4000) -> LineModel:
    """Fit a model on at most ``max_documents`` labelled documents, chosen by a hash of their key.

    Only this sample reaches the driver, with all its lines (320 bytes each). ``usable`` restricts the rows of ``labels`` that may be learned from.
    Keys with several or no labels are left out. If nothing is left to learn from, all texts with a word will score 1.
    """
    known = labels.where(usable) if usable is not None else labels
    known = (known.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna().groupBy("key")
             .agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other").drop("other")
             .orderBy(F.xxhash64("key"), "key").limit(max_documents))
    sample = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(known), "key")
              .groupBy("key", "label").agg(F.min(F.coalesce("text", F.lit(""))).alias("text")).select("text", "label"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_groups(batch.column(0)):
                features, _, firsts = line_features(data, offsets)
                parts = [features[a:b].tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary()), batch.column(1)[first:first + len(parts)]],
                                                 ["features", "label"])

    rows = [r for r in sample.mapInArrow(measured, "features binary, label int").collect() if r["features"]]
    if not rows:
        return UNTAUGHT
    rows.sort(key=lambda r: bytes(r["features"]))
    features = [np.frombuffer(r["features"]).reshape(-1, FEATURES) for r in rows]
    return fit(np.concatenate(features), np.cumsum([0, *map(len, features)]), np.array([r["label"] for r in rows]))


def score_documents(docs: DataFrame, model: LineModel, text: str = "text", score_column: str = "score") -> DataFrame:
    """Add ``score_column`` to every row: 0 to 1, higher for better texts, 0 for null or without a word.

    A column of that name is replaced; all others stay as they are.
    """
    rest = docs.drop(score_column)
    place = rest.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_groups(batch.column(place)):
                scores = pa.array(score_texts(model, data, offsets), pa.float64())
                part = batch.slice(first, len(scores))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*batch.schema.names, score_column])

    return rest.mapInArrow(run, StructType([*rest.schema.fields, StructField(score_column, DoubleType())]))
