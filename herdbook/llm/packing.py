"""Packing tokenised documents into sequences of one length, with little padding.

Documents longer than a sequence are first cut into full ones. What is left is packed by best-fit decreasing: pieces go
from longest to shortest, each into the open sequence that it fills best. A segment tree over the room left in open
sequences finds that one in a few steps. Pieces are dealt at random into groups of about ``GROUP_TOKENS``, which are packed
apart from each other; each group leaves about one sequence that isn't full.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from herdbook.llm.tables import stored

#: Tokens packed together by one task (four bytes each).
GROUP_TOKENS = 8 << 20
#: Words held in memory by a worker, and the longest word held.
HELD_WORDS, HELD_LENGTH = 400_000, 40
#: A word of Latin letters, and marks after it that are tokens of their own.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*#&$%)]*)")
#: Characters of text encoded together.
GROUP_CHARACTERS = 1 << 20


class WordEncoder:
    """Encodes texts word by word, since no token crosses a space; words seen before are looked up.

    It is for tokenizers that drop white space, ignore case and keep a run of letters together.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.held = {"": b""}
        letters = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {ord(c): letters[1](letters[0](c))[0][0] for c in map(chr, range(256)) if PLAIN.fullmatch(c)}

    def _plain(self, letters: str) -> bytes:
        """Token ids of a word of Latin letters, which needs no parsing."""
        return array("I", [token.id for token in self.tokenizer.model.tokenize(letters.translate(self.letters))]).tobytes()

    def _learn(self, words: set[str]) -> None:
        parts = {word: PLAIN.fullmatch(word) for word in words}
        others = list({word if found is None else found[2] for word, found in parts.items()}.difference(self.held))
        encoded = self.tokenizer.encode_batch(others, add_special_tokens=False)
        self.held.update((word, array("I", e.ids).tobytes()) for word, e in zip(others, encoded, strict=True))
        self.held.update((word, self._plain(found[1]) + self.held[found[2]]) for word, found in parts.items() if found)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers, without special tokens added."""
        words = [text.replace("\n", " ").split(" ") for text in texts]
        wanted = {""}.union(*words)
        if len(self.held) > HELD_WORDS:
            self.held = {word: self.held[word] for word in wanted.intersection(self.held)}
        new = wanted.difference(self.held)
        self._learn(new)
        found = [b"".join(map(self.held.__getitem__, each)) for each in words]
        for word in new:
            if len(word) > HELD_LENGTH:
                del self.held[word]
        return found


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return WordEncoder(tokenizer)


def document_pieces(docs: DataFrame, tokenizer_path: str, window: int, end_id: int, key: str, text: str) -> DataFrame:
    """``(key, start, length, doc_tokens, token_ids)``: every document's ids and ``end_id``, cut into full windows and a rest."""
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()

    def cut(keys: pa.Array, texts: list[str]) -> pa.RecordBatch:
        rows, starts, sizes, pieces = [], [], [], []
        for row, ids in enumerate(_encoder(tokenizer).encode(texts)):
            ids += end
            for start in range(0, len(ids), 4 * window):
                rows.append(row)
                starts.append(start // 4)
                sizes.append(len(ids) // 4)
                pieces.append(ids[start:start + 4 * window])
        return pa.RecordBatch.from_arrays(
            [keys.take(pa.array(rows)), pa.array(starts, pa.int64()), pa.array([len(p) // 4 for p in pieces], pa.int64()),
             pa.array(sizes, pa.int64()), pa.array(pieces, pa.binary())], ["key", "start", "length", "doc_tokens", "token_ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, characters = 0, [], 0
            for text in batch.column(1):
                held.append(text.as_py() or "")
                characters += len(held[-1])
                if characters > GROUP_CHARACTERS:
                    yield cut(batch.column(0)[first:first + len(held)], held)
                    first, held, characters = first + len(held), [], 0
            if held:
                yield cut(batch.column(0)[first:], held)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, start long, length long, doc_tokens long, token_ids binary")


class OpenSequences:
    """Open sequences by the room left in them."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        #: How many open sequences lie below each node of the segment tree; leaf ``leaves + r`` is for room ``r``.
        self.below = [0] * (2 * self.leaves)
        self.sequences = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.below[node] += change
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(room, sequence)`` for the least room of at least ``length``, or None if there is none."""
        node, below = length + self.leaves, self.below
        if not below[node]:
            while node > 1 and (node & 1 or not below[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if below[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.sequences[room].pop()


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces, longest first: for each, the piece that began its sequence, and its offset there."""
    begun_by, offsets, open_sequences = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), OpenSequences(window)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room, sequence = open_sequences.take_tightest(length) or (window, piece)
        begun_by[piece], offsets[piece] = sequence, window - room
        if room > length:
            open_sequences.add(room - length, sequence)
    return begun_by, offsets


def pack_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", window: int = 4096,
                   end_id: int = 2) -> DataFrame:
    """Place every token of every document in a sequence of at most ``window`` tokens.

    One row per piece: ``key``, ``start`` and ``length`` in its document, ``doc_tokens`` (the document's tokens with the
    ``end_id`` after the last), ``token_ids`` (little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset`` there.
    Pieces of a sequence follow each other without gaps from 0. A null or empty text is one piece, ``end_id`` alone. Rows
    that share a key or text are packed each on their own. Other columns are not returned. The tokenizer's file is read
    once, here, and sent along with the tasks; texts that spell a special token get its id, as the tokenizer does it.
    """
    pieces = document_pieces(docs, tokenizer_path, window, end_id, key, text)
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    full = pieces.where(F.col("length") == window).select("*", F.col("piece").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < window)
    tokens = rest.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    group = F.pmod(F.xxhash64("piece"), F.lit(-(-tokens // GROUP_TOKENS) or 1))

    def place(group: pa.Table) -> pa.Table:
        begun_by, offsets = best_fit(group["length"].to_numpy(), window)
        return (group.drop_columns("group").append_column("sequence_id", group["piece"].take(pa.array(begun_by)))
                .append_column("offset", pa.array(offsets)))

    packed = rest.withColumn("group", group).groupBy("group").applyInArrow(place, full.schema)
    return full.unionByName(packed).drop("piece").withColumnRenamed("key", key)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves, from the result of :func:`pack_documents`: ``(sequence_id, length, token_ids)``."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))["token_ids"]
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), ordered.alias("parts")).select(
        "sequence_id", "length", F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part)).alias("token_ids"))
