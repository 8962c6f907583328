"""Cleaning flat animal rows into staging rows.

The order of the steps matters and follows the import: resolve the
identifier, drop rows without one, parse the birth date and drop rows where it
fails (counting them), normalize the name, keep the first row per
(identifier, name), drop the 'nan' identifier left by an upstream export, and
normalize the sex. Dropping a row never touches other rows' parent links.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from herdbook.functions.dates import parse_date
from herdbook.functions.identifiers import resolve_identifier
from herdbook.functions.text import normalize_text
from herdbook.sources.schemas import STAGING_COLUMNS

log = logging.getLogger(__name__)

# Identifier text that a missing value becomes in an upstream export.
SENTINEL_ID = "nan"

RECORD_FIELDS = ["RGN", "RGD", "nome", "sexo", "dataNascimento", "paiId", "maeId"]


def with_identifier(df: DataFrame) -> DataFrame:
    """Add ``identificador``: RGD when non-empty, else RGN as it stands."""
    return df.withColumn("identificador", resolve_identifier("RGD", "RGN"))


def require_identifier(df: DataFrame) -> DataFrame:
    """Keep rows whose identifier is not null; an identifier '' is kept."""
    if "identificador" not in df.columns:
        df = with_identifier(df)
    return df.where(F.col("identificador").isNotNull())


def invalid_date_flag(raw_date: str = "dataNascimento"):
    return parse_date(raw_date).isNull()


def require_valid_date(df: DataFrame) -> DataFrame:
    """Keep rows whose birth date parses, replacing the text by the parsed timestamp."""
    return (df.withColumn("dataNascimento", parse_date("dataNascimento"))
            .where(F.col("dataNascimento").isNotNull()))


def invalid_date_count(identified: DataFrame) -> DataFrame:
    """One row: how many identified rows have a missing or unparseable birth date."""
    return identified.agg(F.count_if(invalid_date_flag()).cast("bigint").alias("invalid_dates"))


def warn_dropped_dates(observed: dict) -> int:
    """Log how many animals were dropped for their birth date, as counted by the action that wrote the others."""
    count = observed.get("invalid_dates") or 0
    if count:
        log.warning("%d animal(s) with an invalid birth date were dropped", count)
    return count


def drop_sentinel_id(df: DataFrame) -> DataFrame:
    """Drop rows whose identifier is exactly 'nan'; 'NaN', ' nan', '' and null stay."""
    return df.where(~F.col("identificador").eqNullSafe(F.lit(SENTINEL_ID)))


def dedup_business_key(df: DataFrame, order: list[str], keys=("identificador", "nome")) -> DataFrame:
    """Keep the first row per key in ``order``.

    A grouped minimum over a struct that starts with the order columns: the
    aggregation is partial on each partition, so a key repeated in a large
    share of all rows is reduced before the shuffle, and the choice is
    deterministic (unlike dropDuplicates).
    """
    payload = [c for c in df.columns if c not in keys and c not in order]
    first = F.min(F.struct(*order, *payload)).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + payload])


def clean_records(flat: DataFrame, order: list[str], keep_order: bool = False,
                  scope: tuple[str, ...] = (), observation: Observation | None = None) -> DataFrame:
    """Turn flat animal rows into staging rows.

    ``flat`` holds the seven record fields (dates as raw text) and the
    ``order`` columns that give the visit order. The result has the staging
    columns (and the order columns with ``keep_order``). With an
    ``observation``, the identified rows dropped for their date are counted as
    ``invalid_dates`` by whatever action later runs the result. ``scope``
    columns (such as ``batch_file``) are added to the deduplication key, so
    each scope is cleaned as if on its own.
    """
    df = (flat.select(*scope, *[c for c in order if c not in scope], *RECORD_FIELDS)
          .withColumn("RGD", F.nullif(F.col("RGD"), F.lit(""))))
    identified = require_identifier(df)
    if observation is not None:
        # Counted on the parsed dates, so that each text is parsed once.
        parsed = identified.withColumn("dataNascimento", parse_date("dataNascimento"))
        dated = (parsed.observe(observation, F.count_if(F.col("dataNascimento").isNull()).alias("invalid_dates"))
                 .where(F.col("dataNascimento").isNotNull()))
    else:
        dated = require_valid_date(identified)
    dated = dated.withColumn("nome", normalize_text("nome"))
    scoped = [F.col(c).alias(f"_scope_{c}") for c in scope]
    deduped = dedup_business_key(dated.select("*", *scoped), [c for c in order],
                                 keys=(*[f"_scope_{c}" for c in scope], "identificador", "nome"))
    staged = drop_sentinel_id(deduped).withColumn("sexo", normalize_text("sexo"))
    kept = list(dict.fromkeys([*scope, *order])) if keep_order else list(scope)
    return staged.select(*kept, *STAGING_COLUMNS)
