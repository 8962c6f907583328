"""SentencePiece encoding that keeps the origin of every piece.

Texts are normalised here, by longest matches in the model's compiled character map, so that the source offset of every
normalised byte is known. Pieces are then projected back to byte spans of the original text. No piece of the supported
models continues past a space, so a text's pieces are those of its words: each worker encodes a word once with the
sentencepiece library and looks it up from then on.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
#: Words held in memory by a worker, and the longest word held.
HELD_WORDS, HELD_LENGTH = 400_000, 40
#: Bytes of text encoded together.
GROUP_BYTES = 2 << 20


def character_map(compiled: bytes) -> dict[bytes, bytes]:
    """The replacements in a model's compiled character map: a double-array trie, then its null-ended results."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, results = np.frombuffer(compiled[4:4 + size], "<u4").tolist(), compiled[4 + size:]

    def base(node: int) -> int:
        unit = units[node]
        return node ^ ((unit >> 10) << ((unit & 512) >> 6))

    found, open_nodes = {}, [(base(0), b"")]
    while open_nodes:
        start, prefix = open_nodes.pop()
        for byte in range(1, 256):
            node = start ^ byte
            if node < len(units) and units[node] & 0x800000FF == byte:
                below = base(node)
                if units[node] >> 8 & 1:
                    at = units[below] & 0x7FFFFFFF
                    found[prefix + bytes([byte])] = results[at:results.index(b"\0", at)]
                open_nodes.append((below, prefix + bytes([byte])))
    return found


class SpanEncoder:
    """Encodes texts with one model: token ids, and where in the text's UTF-8 bytes each token ends."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.rules = sentencepiece_model_pb2.NormalizerSpec.FromString(proto.normalizer_spec.SerializeToString())
        if not self.rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that mark the start of a word with an escaped space are supported")
        if any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        self.replacements = character_map(self.rules.precompiled_charsmap)
        self.longest = max(map(len, self.replacements), default=0)
        self.mapped_start = np.zeros(256, dtype=bool)
        self.mapped_start[[key[0] for key in self.replacements]] = True
        by_word = proto.trainer_spec.model_type == proto.trainer_spec.BPE and not any(
            re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces)
        self.word = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+") if by_word else None
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.name = "identity"
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.held: dict[str, bytes] = {}

    def normalise(self, source: bytes) -> tuple[str, np.ndarray]:
        """The text as the model sees it, and for each of its bytes (and its end) the source offset."""
        data = np.frombuffer(source, np.uint8)
        text, origin = data, np.arange(len(data) + 1)
        if self.replacements:
            text, origin = self._replace(source, data)
        if self.rules.remove_extra_whitespaces and len(text):
            spaces = text == 32
            keep = ~spaces
            keep[1:] |= ~spaces[:-1]
            keep[0] = not spaces[0]
            solid = np.flatnonzero(~spaces)
            keep[solid[-1] + 1 if len(solid) else 0:] = False
            text, origin = text[keep], np.append(origin[:-1][keep], len(data))
        if not len(text):
            return "", origin[-1:]
        escaped = text.tobytes().replace(b" ", SPACE.encode())
        origin = np.append(np.repeat(origin[:-1], np.where(text == 32, 3, 1)), origin[-1])
        if self.rules.add_dummy_prefix:
            escaped, origin = SPACE.encode() + escaped, np.concatenate([np.repeat(origin[:1], 3), origin])
        return escaped.decode(), origin

    def _replace(self, source: bytes, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts, origins, done = [], [], 0
        for at in np.flatnonzero(self.mapped_start[data]).tolist():
            if at < done:
                continue
            for end in range(min(len(source), at + self.longest), at, -1):
                if (new := self.replacements.get(source[at:end])) is not None:
                    parts += [source[done:at], new]
                    origins += [np.arange(done, at), np.full(len(new), at)]
                    done = end
                    break
        parts.append(source[done:])
        origins.append(np.arange(done, len(source) + 1))
        return np.frombuffer(b"".join(parts), np.uint8), np.concatenate(origins)

    def _words(self, text: str) -> list[str]:
        """Parts that no piece crosses: words with the spaces before them."""
        if not text or not self.word:
            return [text] if text else []
        words = text.replace(SPACE, " " + SPACE).split(" ")
        if SPACE in words:  # several spaces in a row, or at the end
            return self.word.findall(text)
        return words if words[0] else words[1:]

    def encode(self, sources: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, its token ids with those of begin and end, and the source offset at which each token ends.

        A token covers the bytes from the end of the one before it; begin and end cover none.
        """
        texts = [self.normalise(source) for source in sources]
        words = [self._words(text) for text, _ in texts]
        if len(self.held) > HELD_WORDS:
            self.held.clear()
        held = self.held
        new = list(set().union(*words).difference(held))
        held.update(zip(new, (array("I", ids).tobytes() for ids in self.plain.encode(new, num_threads=1)), strict=True))
        found = []
        for source, (_, origin), each in zip(sources, texts, words, strict=True):
            ids = np.frombuffer(b"".join([held[word] for word in each]), "<u4")
            ends = origin[np.cumsum(self._byte_lengths(ids, each))]
            ids = np.concatenate([[self.library.bos_id()], ids, [self.library.eos_id()]]).astype("<u4")
            found.append((ids, np.concatenate([[0], ends, [len(source)]]).astype("<u4")))
        for word in new:
            if len(word) > HELD_LENGTH:
                del held[word]
        return found

    def _byte_lengths(self, ids: np.ndarray, words: list[str]) -> np.ndarray:
        """Bytes of normalised text that each piece covers; an unknown piece covers what its own text says."""
        lengths = self.lengths[ids.astype(np.intp)]
        unknown = np.flatnonzero(ids == self.plain.unk_id())
        if len(unknown):
            surfaces = [piece for each in self.plain.encode(words, out_type=str, num_threads=1) for piece in each]
            lengths[unknown] = [len(surfaces[i].encode()) for i in unknown]
        return lengths


def encode_documents(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text: one row per document.

    ``token_ids`` and ``token_ends`` hold little-endian unsigned 32-bit numbers (``numpy.frombuffer(x, "<u4")``): the
    ids with begin and end, and the byte of the original text at which each token ends. ``decoded`` is the library's
    decoding of the ids. A null text counts as empty and has two tokens. The model file is read once, here, and sent
    along with the tasks. Other columns are not returned.
    """
    model = Path(model_path).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpanEncoder(model)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).fill_null(b"")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(texts):
                before = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, before + GROUP_BYTES, "right")))
                encoded = encoder.encode(texts[first:last].to_pylist())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:last],
                    pa.array([len(ids) for ids, _ in encoded], pa.int64()),
                    pa.array([ids.tobytes() for ids, _ in encoded], pa.binary()),
                    pa.array([ends.tobytes() for _, ends in encoded], pa.binary()),
                    pa.array([encoder.library.decode(ids.tolist()) for ids, _ in encoded], pa.string()),
                ], ["key", "n_tokens", "token_ids", "token_ends", "decoded"])
                first = last

    kind = docs.schema[key].dataType.simpleString()
    encoded = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, n_tokens long, token_ids binary, token_ends binary, decoded string")
    return encoded.withColumnRenamed("key", key)
