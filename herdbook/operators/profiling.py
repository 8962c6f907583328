"""Data-quality profiles of documents, imports and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from herdbook.functions.dates import parse_date
from herdbook.functions.identifiers import resolve_identifier
from herdbook.functions.sampling import unit_draw
from herdbook.functions.text import normalize_text
from herdbook.operators.reconcile import database_scan
from herdbook.sources.documents import EMPTY, MALFORMED, OBJECT, OTHER

# A document row is late when it arrives more than this long after its file.
LATE_AFTER_SECONDS = 172_800


def _distinct_elements(docs: DataFrame, *cols: str) -> DataFrame:
    return docs.select("batch_file", "root_pos", *cols).dropDuplicates(["batch_file", "root_pos"])


def drop_repeated_documents(docs: DataFrame) -> DataFrame:
    """One row per (batch_file, root_pos); re-sent copies are identical, so any copy will do."""
    return docs.dropDuplicates(["batch_file", "root_pos"])


def late_documents(docs: DataFrame, manifest: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Elements received more than ``late_after_seconds`` after their file's submission."""
    elements = _distinct_elements(docs, "received_at")
    joined = elements.join(manifest.select("batch_file", "submitted_at"), "batch_file")
    micros = F.expr("timestampdiff(MICROSECOND, submitted_at, received_at)")
    return (joined.where(micros > F.lit(late_after_seconds * 1_000_000))
            .select("batch_file", "root_pos", "submitted_at", "received_at",
                    F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")))


def manifest_gaps(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """File names found in only one of the document table and the manifest."""
    delivered = docs.groupBy("batch_file").agg(F.count("*").cast("bigint").alias("rows"))
    announced = manifest.select("batch_file", F.lit(True).alias("announced"))
    both = delivered.join(announced, "batch_file", "full_outer")
    return (both.where(F.col("rows").isNull() | F.col("announced").isNull())
            .select("batch_file",
                    F.when(F.col("rows").isNull(), F.lit("no_documents"))
                    .otherwise(F.lit("not_in_manifest")).alias("gap"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def batch_quality_summary(docs: DataFrame, scan: DataFrame, occurrences: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per delivered file: elements, repeats, element classes, acceptance, manifest presence and nodes."""
    rows = docs.groupBy("batch_file").agg(F.count("*").cast("bigint").alias("_rows"))
    classes = scan.groupBy("batch_file").agg(
        F.count("*").cast("bigint").alias("elements"),
        *[F.count_if(F.col("status") == F.lit(s)).cast("bigint").alias(s) for s in (OBJECT, EMPTY, OTHER, MALFORMED)],
        F.bool_and("file_accepted").alias("file_accepted"))
    nodes = occurrences.groupBy("batch_file").agg(F.count("*").cast("bigint").alias("_nodes"))
    announced = manifest.select("batch_file", F.lit(True).alias("_announced"))
    out = rows.join(classes, "batch_file").join(nodes, "batch_file", "left").join(announced, "batch_file", "left")
    return out.select(
        "batch_file", "elements", (F.col("_rows") - F.col("elements")).alias("repeated_rows"),
        F.col(OBJECT).alias("objects"), F.col(EMPTY).alias("empty"), F.col(OTHER).alias("other"),
        F.col(MALFORMED).alias("malformed"), "file_accepted",
        F.coalesce(F.col("_announced"), F.lit(False)).alias("in_manifest"),
        F.when(F.col("file_accepted"), F.coalesce(F.col("_nodes"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("nodes"))


def identifier_conflicts(occurrences: DataFrame) -> DataFrame:
    """Identifiers whose copies disagree on normalized name, birth day or normalized sex.

    Equal statements about an animal are counted first, so a very frequent
    animal does not load one task with all its copies. Distinct values are
    then counted only for identifiers with more than one statement: no other
    can disagree, and these are few.
    """
    ident = resolve_identifier("Rgd", "Rgn")
    rows = occurrences.select(ident.alias("identificador"), normalize_text("Nome").alias("n"),
                              F.to_date(parse_date("DataNascimento")).alias("d"),
                              normalize_text("Sexo").alias("s"))
    rows = rows.where(F.col("identificador").isNotNull() & (F.col("identificador") != F.lit("")))
    stated = rows.groupBy("identificador", "n", "d", "s").agg(F.count("*").alias("times"))
    several = stated.withColumn("statements", F.count("*").over(Window.partitionBy("identificador"))).where("statements > 1")
    counted = several.groupBy("identificador").agg(
        F.sum("times").cast("bigint").alias("occurrences"),
        F.count_distinct("n").cast("bigint").alias("names"),
        (F.count_distinct("d") + F.max(F.col("d").isNull().cast("int"))).cast("bigint").alias("dates"),
        F.count_distinct("s").cast("bigint").alias("sexes"))
    return counted.where((F.col("names") > 1) | (F.col("dates") > 1) | (F.col("sexes") > 1))


def invalid_date_values(flat: DataFrame) -> DataFrame:
    """Raw birth date values that fail to parse on identified rows, with their row counts."""
    identified = flat.where(resolve_identifier("RGD", "RGN").isNotNull())
    bad = identified.where(parse_date("dataNascimento").isNull())
    return bad.groupBy(F.col("dataNascimento").alias("raw_value")).agg(
        F.count("*").cast("bigint").alias("occurrences"))


def sex_value_profile(staged: DataFrame) -> DataFrame:
    """Rows per distinct normalized sex value, '' included."""
    return staged.groupBy("sexo").agg(F.count("*").cast("bigint").alias("rows"))


def unidentified_animals(occurrences: DataFrame) -> DataFrame:
    """Occurrences without a usable identifier, with their temporary visit key."""
    ident = resolve_identifier("Rgd", "Rgn")
    return (occurrences.where(ident.isNull() | (ident == F.lit("")))
            .select("batch_file", "root_pos", "path", "visit_key", "Nome", "DataNascimento"))


def registry_duplicate_keys(registry: DataFrame) -> DataFrame:
    """Registry keys (identifier, normalized name) held by two or more rows, with their ids."""
    scan = database_scan(registry).where(F.col("identificador").isNotNull())
    grouped = scan.groupBy("identificador", "nome").agg(
        F.count("*").cast("bigint").alias("rows"), F.sort_array(F.collect_list("animal_id")).alias("animal_ids"))
    return grouped.where(F.col("rows") >= 2)


def top_sires_by_progeny(registry: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` sires with most registry offspring; ties broken by identifier.

    The per-sire counts are reduced on each partition, and the top rows are
    taken with a distributed top-k before the small final ranking.
    """
    sires = registry.where(F.col("paiId").isNotNull() & (F.col("paiId") != F.lit("")))
    counts = sires.groupBy("paiId").agg(F.count("*").cast("bigint").alias("progeny"))
    best = counts.orderBy(F.desc("progeny"), F.asc("paiId")).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("progeny"), F.asc("paiId"))))
    return ranked.select(F.col("rank").cast("int"), "paiId", "progeny")


def audit_sample(staged: DataFrame, seed: int = 0, rate: float = 0.01) -> DataFrame:
    """A repeatable sample of staged rows: md5 of (seed, 'audit', identifier, name) below ``rate``."""
    draw = unit_draw(F.lit(str(seed)), F.lit("audit"), F.col("identificador"), F.col("nome"))
    return staged.where(draw < F.lit(rate))


def dangling_parent_links(staged: DataFrame, registry: DataFrame) -> DataFrame:
    """Staged father or mother links to animals neither staged nor registered."""
    links = staged.select("identificador", "nome", F.inline(F.array(
        F.struct(F.lit("Pai").alias("link"), F.col("paiId").alias("parent_id")),
        F.struct(F.lit("Mae").alias("link"), F.col("maeId").alias("parent_id")))))
    links = links.where(F.col("parent_id").isNotNull())
    known = (staged.select(F.col("identificador").alias("parent_id"))
             .unionByName(registry.select(resolve_identifier("RGD", "RGN").alias("parent_id")))
             .where(F.col("parent_id").isNotNull()).distinct())
    return links.join(known, "parent_id", "left_anti").select("identificador", "nome", "link", "parent_id")


def parent_role_conflicts(registry: DataFrame) -> DataFrame:
    """Registered animals whose sex contradicts how the registry names them as parents.

    One row per registry identifier that is named as a father while registered
    'F', as a mother while registered 'M', or as both father and mother:
    ``identificador, sexo, as_father, as_mother`` (row counts naming it).
    The role counts are grouped per parent identifier before joining, so a
    sire named in a third of all rows is one row here.
    """
    roles = parent_roles(registry)
    animals = database_scan(registry).where(F.col("identificador").isNotNull()).select("identificador", "sexo")
    joined = animals.join(roles, "identificador")
    conflict = (((F.col("as_father") > 0) & (F.col("sexo") == F.lit("F")))
                | ((F.col("as_mother") > 0) & (F.col("sexo") == F.lit("M")))
                | ((F.col("as_father") > 0) & (F.col("as_mother") > 0)))
    return joined.where(conflict).select("identificador", "sexo", "as_father", "as_mother")


def parent_roles(*frames: DataFrame) -> DataFrame:
    """Per identifier named as a parent in any of ``frames`` (``paiId``/``maeId``): how often as father, as mother."""
    roles = None
    for df in frames:
        part = df.select(F.inline(F.array(
            F.struct(F.col("paiId").alias("identificador"), F.lit(1).alias("f"), F.lit(0).alias("m")),
            F.struct(F.col("maeId").alias("identificador"), F.lit(0).alias("f"), F.lit(1).alias("m")))))
        roles = part if roles is None else roles.unionByName(part)
    return (roles.where(F.col("identificador").isNotNull() & (F.col("identificador") != F.lit("")))
            .groupBy("identificador").agg(F.sum("f").cast("bigint").alias("as_father"),
                                           F.sum("m").cast("bigint").alias("as_mother")))


def sex_conflicts_by_batch(occurrences: DataFrame, registry: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per delivered file: nodes whose sex contradicts how the documents and the registry name them as parents.

    A node conflicts when its normalized sex is 'F' and its identifier is named
    as a father anywhere, or 'M' and named as a mother. Returns
    ``batch_file, association, conflicting_nodes, animals`` (distinct identifiers),
    for files with at least one conflict; association is null for files missing
    from the manifest.
    """
    roles = parent_roles(occurrences, registry)
    nodes = occurrences.select("batch_file", resolve_identifier("Rgd", "Rgn").alias("identificador"),
                               normalize_text("Sexo").alias("sexo"))
    nodes = nodes.where(F.col("identificador").isNotNull() & (F.col("identificador") != F.lit("")))
    joined = nodes.join(roles, "identificador")
    conflict = (((F.col("sexo") == F.lit("F")) & (F.col("as_father") > 0))
                | ((F.col("sexo") == F.lit("M")) & (F.col("as_mother") > 0)))
    per_file = (joined.where(conflict).groupBy("batch_file")
                .agg(F.count("*").cast("bigint").alias("conflicting_nodes"),
                     F.count_distinct("identificador").cast("bigint").alias("animals")))
    return (per_file.join(manifest.select("batch_file", "association"), "batch_file", "left")
            .select("batch_file", "association", "conflicting_nodes", "animals"))
