"""Jobs over the pedigree document table: scanning, flattening, traversal and profiles.

Each job takes a session and the folder holding the tables, and returns a
DataFrame. Intermediate tables go under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.functions.dates import parse_date
from herdbook.operators import approximate, hierarchy, history, profiling
from herdbook.operators.hierarchy import ORDER
from herdbook.plans import importer
from herdbook.session import materialize
from herdbook.sources import documents, tables

# Reference SQL (DuckDB) for the jobs below that need no JSON traversal.
DISTINCT_DOCUMENTS_SQL = "SELECT DISTINCT * FROM pedigree_docs"
LATE_ELEMENTS_SQL = (
    "SELECT d.batch_file, d.root_pos, m.submitted_at, d.received_at, "
    "CAST(floor(epoch_us(d.received_at - m.submitted_at) / 1000000) AS BIGINT) AS delay_seconds "
    "FROM (SELECT DISTINCT batch_file, root_pos, received_at FROM pedigree_docs) d "
    "JOIN batch_manifest m ON d.batch_file = m.batch_file "
    "WHERE epoch_us(d.received_at - m.submitted_at) > 172800000000")
MANIFEST_GAPS_SQL = (
    "SELECT coalesce(d.batch_file, m.batch_file) AS batch_file, "
    "CASE WHEN d.batch_file IS NULL THEN 'no_documents' ELSE 'not_in_manifest' END AS gap, "
    "CAST(coalesce(d.n, 0) AS BIGINT) AS rows FROM (SELECT batch_file, count(*) AS n FROM pedigree_docs GROUP BY 1) d "
    "FULL OUTER JOIN batch_manifest m ON d.batch_file = m.batch_file "
    "WHERE d.batch_file IS NULL OR m.batch_file IS NULL")
ELEMENT_CLASSES_SQL = """
WITH e AS (SELECT DISTINCT batch_file, root_pos, doc FROM pedigree_docs),
c AS (SELECT batch_file, root_pos,
        CASE WHEN NOT json_valid(doc) THEN 'malformed'
             WHEN json_type(doc) = 'OBJECT' AND json_array_length(json_keys(doc)) > 0 THEN 'object'
             WHEN json_type(doc) IN ('OBJECT', 'NULL') THEN 'empty'
             ELSE 'other' END AS status FROM e)
SELECT batch_file, root_pos, status,
       bool_and(status <> 'malformed') OVER (PARTITION BY batch_file) AND suffix(batch_file, '.json') AS file_accepted
FROM c
"""


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.pedigree_docs(spark, tables_dir)


def _occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return importer.flatten_documents(_docs(spark, tables_dir))


def json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each element's class (object, empty, other, malformed) and its file's acceptance.

    The documents are parsed once; the rejected files are logged from the
    written element classes, which also give the result.
    """
    scan = materialize(documents.json_scan(_docs(spark, tables_dir)), "element_classes")
    rejected = (documents.file_acceptance(scan.select("batch_file", "status"))
                .where(~F.col("file_accepted")).select("batch_file", "reason"))
    documents.log_rejected(rejected)
    return scan


def root_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable top-level animals of accepted files, numbered in visit order."""
    return documents.root_explode(documents.json_scan(_docs(spark, tables_dir)))


def pedigree_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every animal node occurrence of the accepted documents with its place in the tree."""
    return _occurrences(spark, tables_dir).select(*ORDER, "depth", *hierarchy.NODE_FIELDS)


def visit_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key under which traversal treats each occurrence as already seen."""
    return _occurrences(spark, tables_dir).select(*ORDER, "visit_key")


def first_occurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first occurrence of each animal across the input, without pruning subtrees."""
    return hierarchy.first_occurrence(_occurrences(spark, tables_dir))


def prune_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences kept when a repeated animal is skipped with its whole subtree."""
    return hierarchy.prune_repeats(_occurrences(spark, tables_dir))


def parent_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Father and mother identifiers of each occurrence (an adjacency list)."""
    return _occurrences(spark, tables_dir).select(*ORDER, "paiId", "maeId")


def project_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each occurrence projected onto the seven flat record fields."""
    return hierarchy.project_record(_occurrences(spark, tables_dir))


def identifier_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node identifiers as text, whatever JSON type they arrive in."""
    occ = _occurrences(spark, tables_dir)
    return occ.select(*ORDER, F.col("Rgn").alias("rgn_text"), F.col("Rgd").alias("rgd_text"))


def unidentified_animals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences without a usable identifier, with their temporary key."""
    return profiling.unidentified_animals(_occurrences(spark, tables_dir))


def flat_animal_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows of the occurrences the traversal keeps, with parent identifiers."""
    return importer.flat_records_from_documents(_docs(spark, tables_dir))


def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows of one import of all documents."""
    return importer.stored_staging(_docs(spark, tables_dir))


def invalid_date_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw birth dates that make identified animals drop out, with counts."""
    return profiling.invalid_date_values(flat_animal_records(spark, tables_dir))


def sex_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per normalized sex value among the staged animals."""
    return profiling.sex_value_profile(clean_records(spark, tables_dir))


def identifier_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers whose copies disagree on name, birth day or sex."""
    return profiling.identifier_conflicts(_occurrences(spark, tables_dir))


def drop_repeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document table without re-sent copies."""
    return profiling.drop_repeated_documents(_docs(spark, tables_dir))


def late_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements received more than two days after their file was submitted."""
    return profiling.late_documents(_docs(spark, tables_dir), tables.batch_manifest(spark, tables_dir))


def manifest_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files announced but never delivered, and delivered but never announced."""
    return profiling.manifest_gaps(_docs(spark, tables_dir), tables.batch_manifest(spark, tables_dir))


def batch_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: elements, repeats, classes, acceptance, manifest presence, nodes."""
    docs = _docs(spark, tables_dir)
    scan = hierarchy.scan_documents(docs)
    classes = scan.elements.join(scan.acceptance().select("batch_file", "file_accepted"), "batch_file")
    return profiling.batch_quality_summary(docs, classes, scan.accepted_occurrences(),
                                           tables.batch_manifest(spark, tables_dir))


def animal_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each animal's name, sex and birth date over time, and which file changed them."""
    return history.animal_versions(hierarchy.flatten_documents(_docs(spark, tables_dir), carry=("received_at",)))


def state_at_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of each parent when its offspring was registered."""
    return history.states_at_registration(
        hierarchy.flatten_documents(_docs(spark, tables_dir), carry=("received_at", "registered_at")))


def audit_sample(spark: SparkSession, tables_dir: str, seed: int = 0, rate: float = 0.01) -> DataFrame:
    """A repeatable sample of staged animals for manual checks."""
    return profiling.audit_sample(clean_records(spark, tables_dir), seed, rate)


def approx_birth_date_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated birth date quartiles of top-level animals per breed association.

    Each document is parsed once into a narrow written table (element class
    and birth day), from which both file acceptance and the births come.
    """
    parsed = documents.parse_elements(_docs(spark, tables_dir).select("batch_file", "root_pos", "doc"))
    roots = materialize(parsed.select(
        "batch_file", "root_pos", "status",
        F.to_date(parse_date(F.try_variant_get("node", "$.DataNascimento", "string"))).alias("birth"))
        .dropDuplicates(["batch_file", "root_pos"]), "root_births")
    rejected = (documents.file_acceptance(roots.select("batch_file", "status"))
                .where(~F.col("file_accepted")).select("batch_file"))
    births = (roots.where(F.col("status") == documents.OBJECT).join(rejected, "batch_file", "left_anti")
              .select("batch_file", "birth"))
    manifest = tables.batch_manifest(spark, tables_dir).select("batch_file", "association")
    return approximate.birth_date_quantiles(births.join(manifest, "batch_file"))


def approx_distinct_animals_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct animals per batch file."""
    return approximate.distinct_animals_by_batch(_occurrences(spark, tables_dir))


def approx_top_sires(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sires that father at least 1% of the animal occurrences in the documents."""
    return approximate.frequent_sires(_occurrences(spark, tables_dir))


def sex_conflicts_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, nodes whose sex contradicts their role as a father or mother."""
    return profiling.sex_conflicts_by_batch(_occurrences(spark, tables_dir), tables.registry_animals(spark, tables_dir),
                                            tables.batch_manifest(spark, tables_dir))
