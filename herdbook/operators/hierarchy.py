"""Pedigree trees as occurrence tables.

Every animal node reached from a root becomes one row keyed by
``(batch_file, root_pos, path)``: ``path`` is '' for the root, with '0'
appended for each step to the father ('Pai') and '1' for each step to the
mother ('Mae'). Sorting by ``(batch_file, root_pos, path)`` in binary string
order is exactly the depth-first visit order (self, father's tree, mother's
tree), so no traversal state is needed: order is data.

Flattening unrolls a fixed number of generations per pass straight from the
parsed Variant, so the documents are parsed and scanned once; only nodes
deeper than that carry their subtree into a further pass.
"""

from __future__ import annotations

import itertools
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from herdbook.functions.identifiers import resolve_identifier
from herdbook.session import materialize, materialize_observed
from herdbook.sources.documents import file_acceptance, is_node, parse_elements

log = logging.getLogger(__name__)

# Keys of an animal node.
PARENT_KEYS = {"0": "Pai", "1": "Mae"}
NODE_FIELDS = ["Rgn", "Rgd", "Nome", "Sexo", "DataNascimento"]
NODE_TYPE = "struct<{}, {}>".format(", ".join(f"{field}: string" for field in NODE_FIELDS), ", ".join(
    f"{key}: struct<Rgd: string, Rgn: string>" for key in PARENT_KEYS.values()))

# Parts of the key given to a node without identifier: TEMP_<name>_<date>,
# with these stand-ins for an absent name or date and for a JSON null.
TEMP_PREFIX = "TEMP_"
ABSENT_NAME = "SEM_NOME"
ABSENT_DATE = ""
JSON_NULL_TEXT = "None"

ORDER = ["batch_file", "root_pos", "path"]

# Column that numbers the written occurrences, in the order in which they lie in their files.
PLACE = "place"
# Bits by which the numbers of one pass over the documents are apart from those of the next.
PASS_BITS = 55

# Most 64-bit words that are sent to every executor to mark the kept occurrences, one bit for each.
MOST_WORDS = 4_000_000

# Most re-sent elements whose hashes (8 bytes each) are sent to every executor.
MOST_REPEATED = 1_000_000


def _json_path(rel: str) -> str:
    return "$" + "".join("." + PARENT_KEYS[step] for step in rel)


def _paths(min_len: int, max_len: int) -> list[str]:
    return ["".join(p) for n in range(min_len, max_len + 1) for p in itertools.product("01", repeat=n)]


def _nodes(node: Column, rels: list[str], depth: int) -> Column:
    """The animals at the given relative paths below ``node``, as an array of structs.

    ``visit_key`` is the key under which traversal treats an animal as already seen: its identifier when non-empty, else
    TEMP_<Nome>_<DataNascimento> from the raw values, with 'SEM_NOME' / '' for absent keys and 'None' for JSON null.
    All fields of an animal are read in one cast. What that does not tell (whether a node without any known field is
    empty, whether a missing name is absent or a JSON null) is looked up only where it matters.
    """
    def raw(found: Column, key: str = "") -> Column:
        return F.try_variant_get(node, F.concat(found["at"], F.lit(key)), "variant")

    def key_part(found: Column, key: str, absent: str) -> Column:
        missing = F.when(F.is_variant_null(raw(found, f".{key}")), F.lit(JSON_NULL_TEXT)).otherwise(F.lit(absent))
        return F.coalesce(found["n"][key], missing)

    def is_present(found: Column) -> Column:
        fields = [found["n"][field].isNotNull() for field in [*NODE_FIELDS, *PARENT_KEYS.values()]]
        return found["n"].isNotNull() & (reduce(lambda x, y: x | y, fields) | is_node(raw(found)))

    def row(found: Column) -> Column:
        n = found["n"]
        ident, father, mother = (resolve_identifier(x["Rgd"], x["Rgn"]) for x in (n, n["Pai"], n["Mae"]))
        temp = F.concat(F.lit(TEMP_PREFIX), key_part(found, "Nome", ABSENT_NAME), F.lit("_"),
                        key_part(found, "DataNascimento", ABSENT_DATE))
        has_parents = reduce(lambda x, y: x | y, [
            n[key].isNotNull() & is_node(raw(found, f".{key}")) for key in PARENT_KEYS.values()])
        return F.struct(
            found["rel"].alias("rel"), *[n[field].alias(field) for field in NODE_FIELDS],
            father.alias("paiId"), mother.alias("maeId"), F.when(ident != F.lit(""), ident).otherwise(temp).alias("visit_key"),
            F.when((F.length(found["rel"]) == depth) & has_parents, F.to_json(raw(found))).alias("cont"))

    found = F.array(*[F.struct(F.lit(rel).alias("rel"), F.lit(_json_path(rel)).alias("at"),
                               F.try_variant_get(node, _json_path(rel), NODE_TYPE).alias("n")) for rel in rels])
    return F.transform(F.filter(found, is_present), row)


def _unroll(anchors: DataFrame, rels: list[str], depth: int, carry: tuple[str, ...],
            with_status: bool = False) -> DataFrame:
    """Expand each anchor's nodes at the given relative paths into rows.

    With ``with_status`` every anchor (a document element) also yields one
    row with a null ``path`` and its element ``status``, so that element
    classes and file acceptance come from the same single parse.
    """
    present = _nodes(F.col("node"), rels, depth)
    if with_status:
        fields = ["rel", *NODE_FIELDS, "paiId", "maeId", "visit_key", "cont"]
        present = F.concat(F.array(F.struct(*[F.lit(None).cast("string").alias(f) for f in fields])), present)
    exploded = anchors.select("batch_file", "root_pos", *carry, "prefix", *(["status"] if with_status else []),
                              F.inline(present))
    path = F.concat(F.col("prefix"), F.col("rel"))
    return exploded.select(
        "batch_file", "root_pos", *carry,
        *([F.when(F.col("rel").isNull(), F.col("status")).alias("status")] if with_status else []),
        path.alias("path"), F.length(path).alias("depth"), *NODE_FIELDS, "paiId", "maeId", "visit_key", "cont")


def _stored_occurrences(rows: DataFrame, number: int = 0) -> tuple[DataFrame, int]:
    """The occurrences that pass ``number`` found, written with their places, and how many have deeper ancestors."""
    placed = rows.withColumn(PLACE, F.monotonically_increasing_id() + F.lit(number << PASS_BITS))
    stored, metrics = materialize_observed(placed, "occurrences", deeper=F.count_if(F.col("cont").isNotNull()))
    return stored, metrics["deeper"]


def _deeper_passes(first: DataFrame, deeper: int, carry: tuple[str, ...], generations: int) -> list[DataFrame]:
    """Further passes for nodes below the first ``generations`` generations."""
    parts = []
    chunk, pending = first, deeper
    while pending:
        anchors = chunk.where(F.col("cont").isNotNull()).select(
            "batch_file", "root_pos", *carry, F.col("path").alias("prefix"),
            F.parse_json(F.col("cont")).alias("node"))
        rows = _unroll(anchors, _paths(1, generations), generations, carry)
        chunk, pending = _stored_occurrences(rows, len(parts) + 1)
        parts.append(chunk.drop("cont"))
    return parts


def pedigree_flatten(roots: DataFrame, carry: tuple[str, ...] = (), generations_per_pass: int = 4) -> DataFrame:
    """Every node reached from each root, one row per occurrence, without deduplication of animals.

    ``roots`` holds ``batch_file, root_pos, *carry, node`` (a Variant object).
    Rows are ``batch_file, root_pos, *carry, path, depth, Rgn, Rgd, Nome, Sexo,
    DataNascimento, paiId, maeId, visit_key, place``. Re-sent copies of a root (equal
    ``batch_file, root_pos``) count once. Parents that are absent, null, {} or
    not objects are skipped with no subtree. Any depth is reached: each pass
    unrolls ``generations_per_pass`` generations, and nodes at the last one
    that still have parents seed the next pass.
    """
    anchors = roots.select("batch_file", "root_pos", *carry, F.lit("").alias("prefix"), "node")
    rows = _unroll(anchors, _paths(0, generations_per_pass), generations_per_pass, carry).dropDuplicates(ORDER)
    first, deeper = _stored_occurrences(rows)
    parts = [first.drop("cont"), *_deeper_passes(first, deeper, carry, generations_per_pass)]
    return reduce(lambda a, b: a.unionByName(b), parts)


@dataclass
class DocumentScan:
    """What one parse of the documents yields: node occurrences and element classes."""

    occurrences: DataFrame
    elements: DataFrame

    def acceptance(self) -> DataFrame:
        """Per file: ``batch_file, file_accepted, reason``."""
        return file_acceptance(self.elements.select("batch_file", "status"))

    def accepted_occurrences(self) -> DataFrame:
        """Occurrences of accepted files.

        Every occurrence's file has an acceptance row, so this removes the rejected
        files rather than keeping the accepted ones. Their names are written first:
        Spark then knows that they are few and broadcasts them, instead of shuffling
        every occurrence by file name, which puts a large file in one task.
        """
        rejected = materialize(self.acceptance().where(~F.col("file_accepted")).select("batch_file"), "rejected")
        return self.occurrences.join(rejected, "batch_file", "left_anti")


def _element_hash() -> Column:
    return F.xxhash64("batch_file", "root_pos")


def _repeated_elements(docs: DataFrame) -> tuple[DataFrame, int]:
    """Hashes (``element``) of the elements that were sent more than once, and how many there are.

    Only these have copies to drop, so all other nodes are written without being shuffled. An element that shares its
    hash with another is merely checked for copies in vain.
    """
    counted = docs.groupBy(_element_hash().alias("element")).agg(F.count("*").alias("copies")).where("copies > 1")
    repeated, seen = materialize_observed(counted.select("element"), "repeated-elements", rows=F.count(F.lit(1)))
    return repeated, seen["rows"]


def distinct_elements(docs: DataFrame) -> DataFrame:
    """``docs`` without re-sent copies. Only elements that were sent more than once are shuffled."""
    place = ["batch_file", "root_pos"]
    repeated, sent = _repeated_elements(docs)
    if sent > MOST_REPEATED:
        return docs.dropDuplicates(place)
    element, repeated = _element_hash() == F.col("element"), F.broadcast(repeated)
    return docs.join(repeated, element, "left_anti").unionByName(
        docs.join(repeated, element, "left_semi").dropDuplicates(place))


def scan_documents(docs: DataFrame, carry: tuple[str, ...] = (), generations_per_pass: int = 4) -> DocumentScan:
    """Parse every document once into node occurrences and element classes.

    ``docs`` has the document table's shape (``batch_file, root_pos, doc``
    and any ``carry`` columns). The first pass writes the element classes
    alongside the nodes, so file acceptance are aggregated from that narrow
    table and the JSON text is never parsed or shuffled twice.
    """
    source = docs.select("batch_file", "root_pos", *carry, "doc")

    def unrolled(elements: DataFrame) -> DataFrame:
        anchors = parse_elements(elements).select("batch_file", "root_pos", *carry, "status", F.lit("").alias("prefix"),
                                                  "node")
        return _unroll(anchors, _paths(0, generations_per_pass), generations_per_pass, carry, with_status=True)

    repeated, sent = _repeated_elements(source)
    if sent > MOST_REPEATED:
        rows = unrolled(source).dropDuplicates(ORDER)
    else:
        element, repeated = _element_hash() == F.col("element"), F.broadcast(repeated)
        rows = unrolled(source.join(repeated, element, "left_anti")).unionByName(
            unrolled(source.join(repeated, element, "left_semi")).dropDuplicates(ORDER))
    first, deeper = _stored_occurrences(rows)
    nodes = first.where(F.col("path").isNotNull())
    parts = [nodes.drop("cont", "status"),
             *_deeper_passes(nodes, deeper, carry, generations_per_pass)]
    elements = first.where(F.col("path").isNull()).select("batch_file", "root_pos", "status")
    return DocumentScan(reduce(lambda x, y: x.unionByName(y), parts), elements)


def flatten_documents(docs: DataFrame, carry: tuple[str, ...] = (), generations_per_pass: int = 4) -> DataFrame:
    """Node occurrences of the object elements of accepted files, each document parsed once."""
    return scan_documents(docs, carry, generations_per_pass).accepted_occurrences()


def parent_path(path: Column) -> Column:
    """Path of the enclosing occurrence; null for a root."""
    return F.when(F.length(path) > 0, F.expr("substring(path, 1, length(path) - 1)"))


def first_occurrence(occ: DataFrame, per_file: bool = False) -> DataFrame:
    """The first occurrence of each visit_key in ORDER: ``visit_key, batch_file, root_pos, path``.

    A grouped minimum with map-side partial aggregation, so a key repeated in
    a large share of all rows (a popular sire) is reduced on every partition
    before the shuffle. With ``per_file`` every file has its own set of seen
    keys, as when each file is imported by a run of its own.
    """
    groups = ([F.col("batch_file").alias("_file")] if per_file else []) + [F.col("visit_key")]
    return (occ.groupBy(*groups).agg(F.min(F.struct(*ORDER)).alias("first"))
            .select("visit_key", "first.batch_file", "first.root_pos", "first.path"))


def _judge(unsettled: DataFrame, first: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    """Find the occurrences that are certainly kept, and drop those that certainly are not.

    ``first`` holds the first unsettled occurrence of each key. Such an occurrence is kept (``wins``) if everything
    unsettled that encloses it in its document is the first of its key, too. What lies below a ``lost`` one is dropped.
    Subtrees are found by one sorted pass over each document: the paths below ``p`` are those between ``p`` and ``p2``.
    """
    rows = unsettled.select(*ORDER, "visit_key", *carry, "lost", F.lit(False).alias("mark")).unionByName(
        first.select(*ORDER, "visit_key", F.lit(False).alias("lost"), F.lit(True).alias("mark")), allowMissingColumns=True)
    document = Window.partitionBy("batch_file", "root_pos").orderBy("path", F.desc("mark"))

    def below(condition: Column) -> Column:
        end = F.max(F.when(condition, F.concat("path", F.lit("2"))))
        return F.coalesce(end.over(document.rowsBetween(Window.unboundedPreceding, -1)) > F.col("path"), F.lit(False))

    marked = F.lag("mark", 1, False).over(document) & (F.lag("path").over(document) == F.col("path"))
    encloses = F.coalesce(F.lead("path").over(document).startswith(F.col("path")), F.lit(False))
    placed = rows.withColumns({"is_first": marked, "encloses": encloses})
    judged = placed.withColumns({
        "wins": F.col("is_first") & ~below(~F.col("mark") & ~F.col("is_first")), "hidden": below(F.col("lost"))})
    return judged.where(~F.col("mark") & ~F.col("hidden")).select(*ORDER, "visit_key", *carry, "lost", "encloses", "wins")


def prune_repeats(occ: DataFrame, per_file: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences kept by the first-visit rule with subtree pruning.

    An occurrence is kept when its enclosing occurrence is kept (or it is a
    root) and no earlier kept occurrence has its visit_key; a skipped
    occurrence hides its subtree but claims no key.

    Works in rounds over what is still unsettled. Each round settles the keys whose first occurrence is certainly
    reached, drops their other occurrences with all that lies below them, and leaves the rest to the next round. The
    first unsettled occurrence of all is always settled, and most keys are in the first round, so later ones are small.
    Returns ``batch_file, root_pos, path, visit_key`` and the ``carry`` columns of ``occ``.
    """
    group = ["visit_key"] + (["batch_file"] if per_file else [])
    unsettled, left, kept = occ.select(*ORDER, "visit_key", *carry, F.lit(False).alias("lost")), 1, []
    while left:
        judged = materialize(_judge(unsettled, first_occurrence(unsettled.where(~F.col("lost")), per_file), carry), "judged")
        kept.append(judged.where("wins").select(*ORDER, "visit_key", *carry))
        settled = kept[-1].select(*group, F.lit(True).alias("settled"))
        rest = judged.where(~F.col("wins")).join(settled, group, "left").withColumn(
            "lost", F.col("lost") | F.col("settled").isNotNull())
        unsettled, seen = materialize_observed(
            rest.select(*ORDER, "visit_key", *carry, "lost", "encloses"), "unsettled", keep=~F.col("lost") | F.col("encloses"),
            left=F.count_if(~F.col("lost")))
        left = seen["left"]
    log.info("prune_repeats: settled after %d round(s)", len(kept))
    return reduce(lambda x, y: x.unionByName(y), kept)


def project_record(occ: DataFrame) -> DataFrame:
    """The seven flat record fields of each occurrence; an empty Rgd reads as null."""
    return occ.select(*ORDER, F.col("Rgn").alias("RGN"), F.nullif(F.col("Rgd"), F.lit("")).alias("RGD"),
                      F.col("Nome").alias("nome"), F.col("Sexo").alias("sexo"),
                      F.col("DataNascimento").alias("dataNascimento"), "paiId", "maeId")


def kept_occurrences(occ: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``occ`` whose ``place`` is in ``kept``.

    Most occurrences are not kept, and with all their fields they are the largest table of an import. So they stay where
    they are: one bit for each says whether it is kept. Only if even these bits are too many, the rows are shuffled.
    """
    word, bit = F.shiftright(PLACE, 6).alias("word"), (F.col(PLACE) % 64).cast("int")
    bits = kept.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("bits"))
    marks, seen = materialize_observed(bits, "kept-places", words=F.count(F.lit(1)))
    if seen["words"] > MOST_WORDS:
        return occ.join(kept.select(PLACE), PLACE, "left_semi")
    marked = occ.join(F.broadcast(marks), F.shiftright(PLACE, 6) == F.col("word"))
    return marked.where(F.getbit("bits", bit) == 1).drop("word", "bits")


def flat_animal_records(occ: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Flat rows of the occurrences that the traversal keeps (pruning applied).

    ``kept`` is what :func:`prune_repeats` gave for ``occ`` with its ``place`` carried along.
    """
    return project_record(kept_occurrences(occ, prune_repeats(occ, carry=(PLACE,)) if kept is None else kept))
