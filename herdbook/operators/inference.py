"""Inferring a missing or unknown sex from pedigree position and name.

Two kinds of evidence, both computed with joins and grouped aggregates:

* pedigree position: an animal named as some row's father is male, as some
  row's mother female (when it is named as both, this evidence is dropped);
* name: a multinomial naive Bayes model over the upper-cased name tokens and
  the last one and two letters of the first name (endings carry most of the
  signal in Portuguese names), trained on registry rows whose sex is 'M' or
  'F', with add-one smoothing.
  The model is a table of per-token log-likelihoods, so it is joined, never
  collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdbook.functions.text import normalize_text
from herdbook.operators.profiling import parent_roles
from herdbook.operators.scalars import with_scalars

KNOWN_SEXES = ["M", "F"]
TOKEN_SPLIT = r"\s+"


def _tokens(name_col) -> F.Column:
    """Name features: the distinct words, and the endings of the first word marked as such."""
    words = F.filter(F.split(normalize_text(name_col), TOKEN_SPLIT), lambda t: t != F.lit(""))
    first = F.get(words, 0)  # null for a blank name
    endings = F.array(F.concat(F.lit("~1:"), F.substring(first, -1, 1)),
                      F.concat(F.lit("~2:"), F.substring(first, -2, 2)))
    return F.array_distinct(F.concat(words, F.filter(endings, lambda t: t.isNotNull())))


def train_name_model(registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(token log-likelihoods per sex, log-priors per sex) from registry rows of known sex."""
    labelled = registry.select(normalize_text("sexo").alias("sex"), _tokens("nome").alias("tokens")).where(
        F.col("sex").isin(KNOWN_SEXES))
    priors = labelled.groupBy("sex").agg(F.count("*").alias("rows"))
    total_rows = labelled.agg(F.count("*").alias("all_rows"))
    priors = with_scalars(priors, total_rows).select(
        "sex", F.log(F.col("rows") / F.col("all_rows")).alias("log_prior"))
    counts = labelled.select("sex", F.explode("tokens").alias("token")).groupBy("token", "sex").agg(
        F.count("*").alias("n"))
    totals = counts.groupBy("sex").agg(F.sum("n").alias("sex_tokens"))
    vocabulary = counts.select("token").distinct().agg(F.count("*").alias("vocab"))
    grid = counts.select("token").distinct().withColumn("sex", F.explode(F.array(*[F.lit(x) for x in KNOWN_SEXES])))
    smoothed = (grid.join(counts, ["token", "sex"], "left").join(F.broadcast(totals), "sex"))
    smoothed = (with_scalars(smoothed, vocabulary)
                .select("token", "sex", F.log((F.coalesce("n", F.lit(0)) + 1) / (F.col("sex_tokens") + F.col("vocab")))
                        .alias("log_likelihood")))
    return smoothed, priors


def predict_by_name(targets: DataFrame, model: tuple[DataFrame, DataFrame], key: list[str]) -> DataFrame:
    """Most likely sex per target row from its name tokens: ``*key, sex, probability``.

    Tokens the model has never seen carry no evidence; a name with none falls
    back to the prior.
    """
    likelihoods, priors = model
    tokens = targets.select(*key, F.explode_outer(_tokens("nome")).alias("token"))
    scored = (tokens.join(likelihoods, "token", "left")
              .groupBy(*key, "sex").agg(F.sum("log_likelihood").alias("ll")))
    classes = targets.select(*key).withColumn("sex", F.explode(F.array(*[F.lit(x) for x in KNOWN_SEXES])))
    base = classes.join(F.broadcast(priors), "sex")
    joint = (base.join(scored.where(F.col("sex").isNotNull()), [*key, "sex"], "left")
             .select(*key, "sex", (F.col("log_prior") + F.coalesce("ll", F.lit(0.0))).alias("score")))
    best = joint.groupBy(*key).agg(
        F.max_by("sex", "score").alias("sex"), F.max("score").alias("top"), F.collect_list("score").alias("scores"))
    # Relative to the best score, since the likelihood of a very long name is too small for a double.
    total = F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("top")))
    return best.select(*key, "sex", (1 / total).alias("probability"))


def role_sex(*frames: DataFrame) -> DataFrame:
    """Sex implied by being named only as a father ('M') or only as a mother ('F') in ``frames``."""
    roles = parent_roles(*frames)
    return roles.where((F.col("as_father") > 0) != (F.col("as_mother") > 0)).select(
        "identificador", F.when(F.col("as_father") > 0, F.lit("M")).otherwise(F.lit("F")).alias("sex"))


def infer_missing_sex(staged: DataFrame, registry: DataFrame) -> DataFrame:
    """Staged animals whose sex is not 'M' or 'F', with an inferred sex, its method and confidence."""
    targets = staged.where(~F.col("sexo").isin(KNOWN_SEXES)).select("identificador", "nome", "sexo")
    key = ["identificador", "nome"]
    by_role = role_sex(registry, staged)
    by_name = predict_by_name(targets, train_name_model(registry), key)
    joined = (targets.join(by_role.withColumnRenamed("sex", "role_sex"), "identificador", "left")
              .join(by_name, key, "left"))
    return joined.select(
        *key, F.col("sexo").alias("sexo_observed"),
        F.coalesce("role_sex", "sex").alias("sexo_inferred"),
        F.when(F.col("role_sex").isNotNull(), F.lit("pedigree")).otherwise(F.lit("name")).alias("method"),
        F.when(F.col("role_sex").isNotNull(), F.lit(1.0)).otherwise(F.col("probability")).alias("confidence"))
