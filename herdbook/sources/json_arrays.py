"""Elements of JSON array files of any size.

A file is read as the stretches between its commas, which Spark splits over many tasks, and these are put together to
chunks. Whether a chunk starts within a string, and how deep in brackets, follows from sums over the chunks before it.
So each chunk is cut into elements on its own; only elements that cross chunks are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdbook.session import materialize

#: Bytes from which on a chunk is complete.
CHUNK = 4 << 20
#: Longest element in bytes: the most that a Variant holds.
LONGEST = 128 << 20
SPACES = " \t\r\n"
_LEVEL = np.zeros(256, dtype=np.int64)
_LEVEL[list(b"[{")], _LEVEL[list(b"]}")] = 1, -1


def _in_strings(data: np.ndarray, inside: bool) -> tuple[np.ndarray, int]:
    """Which bytes lie in strings if the first one does or does not, and the number of quotes that delimit strings."""
    quotes = data == ord('"')
    if (data == ord("\\")).any():
        plain = np.maximum.accumulate(np.where(data != ord("\\"), np.arange(len(data)), -1))
        at = np.flatnonzero(quotes[1:])
        quotes[1 + at[(at - plain[at]) % 2 == 1]] = False
    return (np.cumsum(quotes) + inside) % 2 == 1, int(quotes.sum())


def _join_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of consecutive stretches of one split, with their quotes and their change of depth outside strings."""
    place, held, number = None, [], 0

    def chunk() -> pa.RecordBatch:
        text = b"".join(held)
        data = np.frombuffer(text, np.uint8)
        within, quotes = _in_strings(data, False)
        levels = _LEVEL[data]
        deeper = int(levels[~within].sum())
        return pa.RecordBatch.from_pylist([{
            "file": place[0], "start": place[1], "file_size": place[2], "number": number, "text": text, "size": len(text),
            "quotes": quotes, "deeper": deeper, "deeper_inside": int(levels.sum()) - deeper}], CHUNKS_ARROW)

    for batch in batches:
        places = np.column_stack([batch.column(i).to_numpy() for i in range(3)])
        texts = batch.column(3).cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        changes = np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1
        for first, last in pairwise([0, *changes, len(texts)] if len(texts) else []):
            here = tuple(places[first].tolist())
            if held and (here != place or sum(map(len, held)) >= CHUNK):
                yield chunk()
                held, number = [], number + 1
            place = here
            held.append(texts.buffers()[2][int(ends[first]):int(ends[last])].to_pybytes())
    if held:
        yield chunk()


CHUNKS = ("file long, start long, file_size long, number long, text binary, size long, quotes long, deeper long, "
          "deeper_inside long")
CHUNKS_ARROW = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in CHUNKS.split(", ")])


def _cut_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of elements in each chunk; ``ended`` says whether the comma after the element was reached."""
    for batch in batches:
        for row in range(len(batch)):
            file, start, number, text, inside, depth = (column[row].as_py() for column in batch.columns)
            data = np.frombuffer(text, np.uint8)
            within, _ = _in_strings(data, inside)
            levels = depth + np.cumsum(np.where(within, 0, _LEVEL[data]))
            commas = np.flatnonzero((data == ord(",")) & ~within & (levels == 1))
            parts = [text[a + 1:b] for a, b in pairwise([-1, *commas.tolist()])]
            ended = [True] * len(parts)
            if (rest := text[commas[-1] + 1 if len(commas) else 0:]):
                parts, ended = [*parts, rest], [*ended, False]
            count = len(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(count, v)) for v in (file, start, number)]
                + [pa.array(np.arange(count)), pa.array(ended), pa.array(parts, pa.binary())],
                ["file", "start", "number", "part", "ended", "text"])


def _before(value: Column) -> Column:
    """Sum of ``value`` over the earlier chunks of the file."""
    order = Window.partitionBy("file").orderBy("start", "number").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(order), F.lit(0))


def array_elements(stretches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut files into the elements of the JSON array that each should hold.

    ``stretches(file, start, file_size, value)`` are the texts between commas, in the order of the scan; ``start`` is
    where the split starts. Returns two tables. ``(file, root_pos, text, last)`` has the elements, which are not checked
    further; the text is null where a bracket of the array is missing or the element is too long, and an empty array has
    the position -1. ``(file, whole)`` says whether every byte of the file was read as part of a stretch.
    """
    chunks = materialize(stretches.select("file", "start", "file_size", F.concat("value", F.lit(",")).cast("binary"))
                         .mapInArrow(_join_chunks, CHUNKS), "chunks")
    state = chunks.drop("text").withColumn("inside", _before(F.col("quotes")) % 2 == 1)
    state = state.withColumn("depth", _before(F.when(F.col("inside"), F.col("deeper_inside")).otherwise(F.col("deeper"))))
    place = ["file", "start", "number"]
    parts = materialize(chunks.select(*place, "text").join(state.select(*place, "inside", "depth"), place)
                        .mapInArrow(_cut_chunks, "file long, start long, number long, part long, ended boolean, text binary"),
                        "parts")
    ends = parts.groupBy(place).agg(F.count_if("ended").alias("ends"))
    parts = parts.join(ends.select(*place, _before(F.col("ends")).alias("earlier")), place).withColumn(
        "root_pos", F.col("earlier") + F.col("part"))

    crossing = (F.col("part") == 0) | ~F.col("ended")
    edges, element = parts.where(crossing), ["file", "root_pos"]
    # What is too long, such as the rest of a file after a missing quote, is not gathered.
    short = edges.groupBy(element).agg(F.sum(F.octet_length("text")).alias("size")).where(F.col("size") <= LONGEST)
    pieces = F.array_sort(F.collect_list(F.struct("start", "number", "text")))
    joined = edges.join(short, element, "left_semi").groupBy(element).agg(
        F.array_join(F.transform(pieces, lambda p: p["text"].cast("string")), "").alias("text"),
        (~F.bool_or("ended")).alias("last"))
    joined = edges.select(element).distinct().join(joined, element, "left")
    # The comma after the file's last stretch is not in the file.
    first, last = F.col("root_pos") == 0, F.coalesce("last", F.lit(False))
    text = F.btrim(F.when(last, F.expr("left(text, length(text) - 1)")).otherwise(F.col("text")), F.lit(SPACES))
    joined = joined.select("file", "root_pos", last.alias("last"), text.alias("text"))
    good = (~first | F.startswith("text", F.lit("["))) & (~F.col("last") | F.endswith("text", F.lit("]")))
    bare = F.substring("text", F.when(first, 2).otherwise(1),
                       F.length("text") - first.cast("int") - F.col("last").cast("int"))
    joined = joined.withColumn("text", F.when(good, bare))
    empty = first & F.col("last") & (F.btrim("text", F.lit(SPACES)) == "")
    joined = joined.select("file", F.when(empty, F.lit(-1)).otherwise(F.col("root_pos")).alias("root_pos"), "text", "last")
    inner = parts.where(~crossing).select("file", "root_pos", F.col("text").cast("string"), F.lit(False).alias("last"))
    whole = chunks.groupBy("file").agg((F.sum("size") == F.max("file_size") + 1).alias("whole"))
    return inner.unionByName(joined), whole
