"""Seeded fault injection: plant known birth date and sex errors in top-level animals.

Each element draws its own numbers from md5 of (seed, field, file, position),
so the same seed changes the same elements on any cluster and partitioning.
Only the top-level animal of an element changes; its ancestors never do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdbook.functions.dates import format_date_iso, parse_date, shift_year
from herdbook.functions.sampling import unit_draw
from herdbook.operators.hierarchy import distinct_elements
from herdbook.sources.documents import MAP_OF_VARIANT, allow_repeated_keys, is_node, json_element

DATE_KEY = "DataNascimento"
SEX_KEY = "Sexo"
DATE_RATE = 0.2
SEX_RATE = 0.1
YEARS = 2

CHANGED, FAILED, UNCHANGED = "changed", "failed", "unchanged"


def _draw(seed: int, field: str) -> Column:
    return unit_draw(F.lit(str(seed)), F.lit(field), F.col("batch_file"), F.col("root_pos").cast("string"))


def _string_value(node: Column, key: str) -> tuple[Column, Column]:
    raw = F.try_variant_get(node, f"$.{key}", "variant")
    is_string = F.coalesce(F.schema_of_variant(raw) == F.lit("STRING"), F.lit(False))
    return F.try_variant_get(node, f"$.{key}", "string"), is_string


def date_edit(node: Column, seed: int = 0, rate: float = DATE_RATE) -> tuple[Column, Column, Column]:
    """(old value, new value, status) of the birth date of a top-level node."""
    old, is_string = _string_value(node, DATE_KEY)
    chosen = (_draw(seed, DATE_KEY) < F.lit(rate)) & is_string & (old != F.lit(""))
    moved = format_date_iso(shift_year(parse_date(old, check_range=False), YEARS))
    status = (F.when(~F.coalesce(chosen, F.lit(False)), F.lit(UNCHANGED))
              .when(moved.isNotNull(), F.lit(CHANGED)).otherwise(F.lit(FAILED)))
    new = F.when(status == F.lit(CHANGED), moved).otherwise(old)
    return old, new, status


def sex_edit(node: Column, seed: int = 0, rate: float = SEX_RATE) -> tuple[Column, Column, Column]:
    """(old value, new value, changed) of the sex of a top-level node: 'F' to 'M', anything else to 'F'."""
    old, is_string = _string_value(node, SEX_KEY)
    chosen = F.coalesce((_draw(seed, SEX_KEY) < F.lit(rate)) & is_string & (old != F.lit("")), F.lit(False))
    new = F.when(chosen, F.when(old == F.lit("F"), F.lit("M")).otherwise(F.lit("F"))).otherwise(old)
    return old, new, chosen


def _object_elements(docs: DataFrame) -> DataFrame:
    allow_repeated_keys(docs.sparkSession)
    deduped = docs.select("batch_file", "root_pos", "doc").dropDuplicates(["batch_file", "root_pos"])
    parsed = deduped.withColumn("node", json_element(F.col("doc")))
    return parsed.where(is_node(F.col("node")))


def perturb_dates(docs: DataFrame, seed: int = 0, rate: float = DATE_RATE) -> DataFrame:
    """Per object element: ``batch_file, root_pos, old_value, new_value, status``."""
    old, new, status = date_edit(F.col("node"), seed, rate)
    return _object_elements(docs).select("batch_file", "root_pos", old.alias("old_value"),
                                         new.alias("new_value"), status.alias("status"))


def perturb_category(docs: DataFrame, seed: int = 0, rate: float = SEX_RATE) -> DataFrame:
    """Per object element: ``batch_file, root_pos, old_sex, new_sex, changed``."""
    old, new, changed = sex_edit(F.col("node"), seed, rate)
    return _object_elements(docs).select("batch_file", "root_pos", old.alias("old_sex"),
                                         new.alias("new_sex"), changed.alias("changed"))


def perturbation_audit(docs: DataFrame, seed: int = 0) -> DataFrame:
    """One row: changed dates, changed sexes, failed dates, and the distinct failed values."""
    old, _, status = date_edit(F.col("node"), seed)
    _, _, changed = sex_edit(F.col("node"), seed)
    edits = _object_elements(docs).select(old.alias("old_value"), status.alias("status"), changed.alias("sex_changed"))
    return edits.agg(
        F.count_if(F.col("status") == CHANGED).cast("bigint").alias("dates_changed"),
        F.count_if("sex_changed").cast("bigint").alias("sexes_changed"),
        F.count_if(F.col("status") == FAILED).cast("bigint").alias("dates_failed"),
        F.array_sort(F.collect_set(F.when(F.col("status") == FAILED, F.col("old_value")))).alias("failed_values"))


def inject_divergences(docs: DataFrame, seed: int = 0, date_rate: float = DATE_RATE,
                       sex_rate: float = SEX_RATE) -> DataFrame:
    """Altered documents: ``batch_file, root_pos, doc, date_changed, sex_changed, date_failed``.

    Elements that are not objects, or not valid JSON, are kept as they are;
    an edited object keeps every other key, its nested nodes, nulls and
    non-ASCII text (its keys come out sorted).
    """
    allow_repeated_keys(docs.sparkSession)
    deduped = distinct_elements(docs.select("batch_file", "root_pos", "doc"))
    node = json_element(F.col("doc"))
    elements = deduped.withColumn("node", node).withColumn("_object", is_node(F.col("node")))
    _, new_date, status = date_edit(F.col("node"), seed, date_rate)
    _, new_sex, sex_changed = sex_edit(F.col("node"), seed, sex_rate)
    elements = elements.withColumns({
        "_status": F.when(F.col("_object"), status),
        "_new_date": new_date,
        "sex_changed": F.col("_object") & sex_changed,
        "_new_sex": new_sex,
    })
    date_changed = F.coalesce(F.col("_status") == F.lit(CHANGED), F.lit(False))
    edited_map = F.transform_values(
        F.col("node").try_cast(MAP_OF_VARIANT),
        lambda k, v: F.when((k == F.lit(DATE_KEY)) & date_changed, F.col("_new_date").cast(T.VariantType()))
        .when((k == F.lit(SEX_KEY)) & F.col("sex_changed"), F.col("_new_sex").cast(T.VariantType()))
        .otherwise(v))
    doc = F.when(date_changed | F.col("sex_changed"), F.to_json(edited_map)).otherwise(F.col("doc"))
    return elements.select(
        "batch_file", "root_pos", doc.alias("doc"), date_changed.alias("date_changed"),
        F.coalesce(F.col("sex_changed"), F.lit(False)).alias("sex_changed"),
        F.coalesce(F.col("_status") == F.lit(FAILED), F.lit(False)).alias("date_failed"))
