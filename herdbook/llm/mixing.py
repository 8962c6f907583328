"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its expected share of the output to its weight. A document's
number of copies is drawn from the Poisson distribution with that mean, by inverting the distribution at a uniform
number hashed from the document's key and text: the same seed gives the same corpus, on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdbook.llm.tables import fresh_name, join_stored, stored


def poisson_steps(mean: float) -> tuple[int, np.ndarray]:
    """The cumulative Poisson distribution from its first count that matters: (that count, probabilities up to each).

    Counts further than twelve standard deviations from the mean (plus twelve) have no weight in double precision.
    """
    reach = 12 * math.sqrt(mean) + 12
    first, last = max(0, math.floor(mean - reach)), math.ceil(mean + reach)
    counts = np.arange(first + 1, last + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log(mean) - np.log(counts))]) if mean > 0 else np.array([0.0])
    weights = np.exp(logs - logs.max())
    return first, np.cumsum(weights) / weights.sum()


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, source: str = "source",
                     temperature: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """Mean number of copies per document for each source: ``(source, n_docs, rate)``.

    ``weights`` gives the wanted shares of the output (a source it does not name gets none); without it, a source's
    share is its number of documents to the power ``temperature``. The expected size of the output is ``epochs``
    times the number of documents whose source has a weight. Null counts as a source of its own.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n_docs"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow(F.col("n_docs").cast("double"), F.lit(temperature)))
    else:
        if any(w < 0 or not math.isfinite(w) for w in weights.values()):
            raise ValueError("weights must be finite and not negative")
        wanted = docs.sparkSession.createDataFrame(
            [(name, float(weight)) for name, weight in weights.items()], "source string, weight double")
        weighed = sizes.join(F.broadcast(wanted), sizes["source"].eqNullSafe(wanted["source"]), "left").select(
            sizes["source"], "n_docs", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    totals = weighed.where("weight > 0").agg(F.sum("weight").alias("all_weights"), F.sum("n_docs").alias("all_docs"))
    return weighed.crossJoin(F.broadcast(totals)).select("source", "n_docs", F.when(
        F.col("weight") > 0, F.col("weight") / F.col("all_weights") * epochs * F.col("all_docs") / F.col("n_docs"))
        .otherwise(0.0).alias("rate"))


def source_key(source: Column) -> Column:
    """The source as a join key: null, which joins with nothing, becomes a text that no other source gives."""
    return F.when(source.isNull(), "null").otherwise(F.concat(F.lit("="), source.cast("string")))


def _with_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rates in batches:
        steps = [poisson_steps(rate) for rate in rates["rate"]]
        yield rates.assign(first=[first for first, _ in steps], steps=[step.tolist() for _, step in steps])


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, key: str = "doc_id",
                source: str = "source", temperature: float = 0.5, epochs: float = 1.0, seed: int = 0,
                copy_column: str = "copy_no", text: str = "text") -> DataFrame:
    """Replicate or drop documents so that sources reach their weights, in a random global order.

    All columns of ``docs`` stay; ``copy_column`` numbers the copies of a row from 0 (a column of that name is
    replaced). Rows with the same key, text and source get the same number of copies. Copies are spread by a hash of key,
    text and copy number and ordered by it, so neighbours in the output are unrelated whatever the input's order.
    """
    rates = repetition_rates(docs, weights, source, temperature, epochs).withColumn("source", source_key(F.col("source")))
    rates = stored(rates.mapInPandas(
        _with_steps, "source string, n_docs long, rate double, first long, steps array<double>"), "repetition-rates")
    name, first, steps, draw, order = (fresh_name(x) for x in ("source", "first", "steps", "draw", "order"))
    rates = rates.select(F.col("source").alias(name), F.col("first").alias(first), F.col("steps").alias(steps))
    joined = join_stored(docs.withColumn(name, source_key(F.col(source))), rates, name)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    copies = F.col(first) + F.size(F.filter(F.col(steps), lambda p: p < F.col(draw)))
    kept = joined.withColumn(draw, uniform).withColumn(copy_column, copies).where(F.col(copy_column) > 0)
    repeated = kept.withColumn(copy_column, F.explode(F.sequence(F.lit(0).cast("long"), F.col(copy_column) - 1)))
    spread = repeated.drop(name, first, steps, draw).withColumn(
        order, F.xxhash64(F.lit(seed + 1), F.col(key), F.col(text), F.col(copy_column)))
    return spread.repartition(order).sortWithinPartitions(order).drop(order)
