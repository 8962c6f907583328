"""Reading pedigree documents: parse each element once, classify it, accept or reject files.

A delivered batch file is a JSON array of animal documents. In the table form
each array element is one row ``(batch_file, root_pos, doc)``. Each element is
parsed once into a Variant; nothing downstream re-reads the JSON text.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdbook.operators.ordering import with_global_position
from herdbook.session import materialize
from herdbook.sources import json_arrays

log = logging.getLogger(__name__)

MAP_OF_VARIANT = T.MapType(T.StringType(), T.VariantType())

# Element classes.
OBJECT, EMPTY, OTHER, MALFORMED = "object", "empty", "other", "malformed"

END_MARK = "end-of-element"

# Files of up to so many bytes are read and parsed as one value each, longer ones in parts.
WHOLE = 8 << 20

# File names that the import accepts end in exactly this suffix.
ACCEPTED_SUFFIX = ".json"


def is_node(v: Column) -> Column:
    """True when a Variant is a JSON object with at least one key (an animal node)."""
    return F.coalesce(F.size(v.try_cast(MAP_OF_VARIANT)) > 0, F.lit(False))


def element_status(v: Column) -> Column:
    """'malformed' (did not parse), 'object', 'empty' ({} or null) or 'other'."""
    keys = F.size(v.try_cast(MAP_OF_VARIANT))
    return (F.when(v.isNull(), F.lit(MALFORMED))
            .when(F.coalesce(keys > 0, F.lit(False)), F.lit(OBJECT))
            .when(F.is_variant_null(v) | F.coalesce(keys == 0, F.lit(False)), F.lit(EMPTY))
            .otherwise(F.lit(OTHER)))


def allow_repeated_keys(spark: SparkSession) -> None:
    """An object that repeats a key is valid JSON (the last one counts); Spark refuses it unless told otherwise."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_element(text: Column) -> Column:
    """The one JSON value that ``text`` holds as a Variant; null if it holds anything else.

    Spark's parser stops after the first value and ignores what follows. So the text is parsed as the first item of a
    list that ends in a mark: only if it is exactly one value does the list have two items, the mark last.
    """
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))).try_cast(T.ArrayType(T.VariantType()))
    whole = F.filter(F.array(items), lambda x: (F.size(x) == 2) & (F.try_variant_get(x[1], "$", "string") == END_MARK))
    return F.get(whole, 0)[0]


def parse_elements(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Add ``node`` (the parsed Variant, null when malformed) and ``status``; drop the text."""
    allow_repeated_keys(docs.sparkSession)
    parsed = docs.withColumn("node", json_element(F.col(doc_col))).drop(doc_col)
    return parsed.withColumn("status", element_status(F.col("node")))


def name_accepted(batch_file: Column) -> Column:
    """Only names ending in lower-case '.json' are accepted ('.JSON', '.json.bak' are not)."""
    return batch_file.endswith(ACCEPTED_SUFFIX)


def file_acceptance(statuses: DataFrame) -> DataFrame:
    """One row per file: accepted, and the reason when it is not.

    ``statuses`` holds ``batch_file`` and ``status`` per element. The
    aggregation is partial on each partition, so a file holding a large share
    of all rows does not land on one task.
    """
    per_file = statuses.groupBy("batch_file").agg(
        F.count_if(F.col("status") == MALFORMED).alias("malformed_elements"))
    good_name = name_accepted(F.col("batch_file"))
    return per_file.select(
        "batch_file",
        (good_name & (F.col("malformed_elements") == 0)).alias("file_accepted"),
        F.concat_ws("; ",
                    F.when(~good_name, F.lit("name does not end in .json")),
                    F.when(F.col("malformed_elements") > 0,
                           F.format_string("%d element(s) are not valid JSON",
                                           F.col("malformed_elements")))).alias("reason"),
    )


def json_scan(docs: DataFrame) -> DataFrame:
    """Classify every element and decide, per file, whether the file is accepted.

    Returns ``batch_file, root_pos, status, file_accepted``; re-sent copies of
    an element count once.
    """
    elements = (parse_elements(docs.select("batch_file", "root_pos", "doc"))
                .select("batch_file", "root_pos", "status")
                .dropDuplicates(["batch_file", "root_pos"]))
    accepted_files = file_acceptance(elements).select("batch_file", "file_accepted")
    return elements.join(accepted_files, "batch_file").select("batch_file", "root_pos", "status", "file_accepted")


def log_rejected(rejected: DataFrame) -> DataFrame:
    """Write all rejected files with their reasons to a table, log how many there are and where they are listed."""
    listed = materialize(rejected, "rejected-files")
    if count := listed.count():
        log.warning("%d file(s) rejected, listed with reasons in %s", count, os.path.dirname(listed.inputFiles()[0]))
    return listed


def root_explode(scan: DataFrame) -> DataFrame:
    """Number the object elements of accepted files 1..n by (batch_file, root_pos)."""
    usable = (scan.where(F.col("file_accepted") & (F.col("status") == OBJECT))
              .select("batch_file", "root_pos"))
    return with_global_position(usable, ["batch_file", "root_pos"], "root_seq")


@dataclass
class Delivery:
    """What a folder of delivered files holds: its documents, and every file with the reason if it is rejected."""

    documents: DataFrame
    files: DataFrame


def _element_text(node: Column) -> Column:
    return F.coalesce(F.to_json(node), F.lit("null"))


def _whole_arrays(files: DataFrame) -> DataFrame:
    """Elements of ``files(file, value)`` that are one JSON array each: ``file, root_pos, last, doc``.

    Every such file also has a row that marks its end, at position -1; any other file has no row.
    """
    items = json_element(F.col("value")).try_cast(T.ArrayType(T.VariantType()))
    end = F.struct(F.lit(-1).cast("bigint").alias("root_pos"), F.lit(True).alias("last"), F.lit(None).cast("string").alias("doc"))
    rows = F.transform(items, lambda node, place: F.struct(
        place.cast("bigint").alias("root_pos"), F.lit(False).alias("last"), _element_text(node).alias("doc")))
    return files.select("file", F.inline(F.concat(F.array(end), rows)))


def read_batch_files(spark: SparkSession, folder: str) -> Delivery:
    """Read a folder of delivered batch files, each one JSON array, into the document table's shape.

    ``documents`` has one row per array element, with its 0-based position. ``files`` has one row per file:
    ``batch_file, reason, elements``; the reason is 'name' if the name does not end in '.json', else 'content' if
    the text is not exactly one JSON array, else null. Rejected files yield no documents and do not hinder others.

    Files may have any size: the text of long ones is spread over tasks (see :mod:`herdbook.sources.json_arrays`), and only
    a single element of them is held as one value; a file with one of more than 128 MB is rejected for its content.
    """
    allow_repeated_keys(spark)
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    short = F.col("_metadata.file_size") <= min(WHOLE, json_arrays.LONGEST)
    # A longer stretch without a comma is cut off, which shows in the size of what was read.
    texts = spark.read.options(**{"lineSep": ",", "mapreduce.input.linerecordreader.line.maxlength": json_arrays.LONGEST}).text(folder)
    # The listing also names empty files, which yield no rows.
    names = [(unquote(path.rsplit("/", 1)[-1]),) for path in texts.inputFiles()]
    listed = spark.createDataFrame(names, "batch_file string").withColumn("file", F.xxhash64("batch_file"))
    elements, read = json_arrays.array_elements(texts.where(name_accepted(name) & ~short).select(
        F.xxhash64(name).alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_size").alias("file_size"), "value"))
    in_parts = materialize(elements.withColumn("node", json_element(F.col("text"))).select(
        "file", "root_pos", "last", F.when(F.col("node").isNotNull(), _element_text(F.col("node"))).alias("doc")), "delivered")
    files = spark.read.option("wholetext", True).text(folder).where(name_accepted(name) & short)
    whole = materialize(_whole_arrays(files.select(F.xxhash64(name).alias("file"), "value")), "delivered")
    read = read.unionByName(whole.where("last").select("file", F.lit(True).alias("whole")))
    rows = in_parts.unionByName(whole)
    counts = rows.groupBy("file").agg(
        F.count_if(F.col("root_pos") >= 0).alias("elements"), F.bool_or("last").alias("closed"),
        F.count_if((F.col("root_pos") >= 0) & F.col("doc").isNull()).alias("malformed"))
    good = counts.join(read, "file").where("whole and closed and malformed = 0").select("file", "elements")
    reason = (F.when(~name_accepted(F.col("batch_file")), F.lit("name")).when(F.col("elements").isNull(), F.lit("content")))
    files = materialize(listed.join(good, "file", "left").select(
        "file", "batch_file", reason.alias("reason"), F.coalesce("elements", F.lit(0)).cast("bigint").alias("elements")), "files")
    unknown = F.lit(None).cast("timestamp_ntz")
    accepted = F.broadcast(files.where("reason is null").select("file", "batch_file"))
    documents = rows.where("root_pos >= 0").join(accepted, "file").select(
        "batch_file", "root_pos", unknown.alias("registered_at"), unknown.alias("received_at"), "doc")
    return Delivery(documents, files.drop("file"))
