"""Cheap estimates over large inputs: quantiles, distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdbook.functions.identifiers import resolve_identifier
from herdbook.operators.scalars import with_scalars

# Relative accuracy setting of the quantile sketch (error about 1/accuracy of the count).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def birth_date_quantiles(births: DataFrame, group: str = "association") -> DataFrame:
    """Quartiles of ``birth`` (a date) per group, from a mergeable quantile sketch."""
    q = F.percentile_approx("birth", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (births.where(F.col("birth").isNotNull()).groupBy(group).agg(q.alias("q"))
            .select(group, F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))


def distinct_animals_by_batch(occurrences: DataFrame) -> DataFrame:
    """Estimated distinct non-empty identifiers per batch file (HyperLogLog++)."""
    ident = resolve_identifier("Rgd", "Rgn")
    rows = occurrences.select("batch_file", ident.alias("ident")).where(
        F.col("ident").isNotNull() & (F.col("ident") != F.lit("")))
    return rows.groupBy("batch_file").agg(
        F.approx_count_distinct("ident", DISTINCT_RSD).cast("double").alias("distinct_animals"))


def frequent_sires(occurrences: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sires holding at least ``min_share`` of all father links, with their share.

    Per-sire counts are combined on each partition before the shuffle, so
    the dominant sires never concentrate their rows on one task; the total is
    a one-row aggregate.
    """
    links = occurrences.where(F.col("paiId").isNotNull()).select("paiId")
    counts = links.groupBy("paiId").agg(F.count("*").alias("n"))
    total = links.agg(F.count("*").alias("total"))
    return (with_scalars(counts, total)
            .select("paiId", (F.col("n") / F.col("total")).alias("share"))
            .where(F.col("share") >= F.lit(min_share)))
