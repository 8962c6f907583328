"""A corpus from raw documents to token ids: each stage reads what the one before it kept.

``STAGES`` names the stages in order; ``run`` applies them to the documents of a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.llm import jaccard_join, jobs, mixing, quality_classifier, sentencepiece_spans, suffix_dedup
from herdbook.llm.tables import fresh_name, join_stored, stored

#: Bytes from which on a repeated passage is cut: less than 50 words of any language here.
PASSAGE = 200


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line classifier rejects."""
    labels = jobs.read_table(spark, sf_dir, "labels")
    model = quality_classifier.train(docs, labels, usable=~jobs.held_out())
    score = fresh_name("score")
    scored = quality_classifier.score_documents(docs, model, score_column=score)
    return scored.where(F.col(score) >= jobs.GOOD_SCORE).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near copies: that with the smallest id; rows without an id go first.

    Ids may repeat or be missing, so a row is known by its place in the files that ``docs`` is read from.
    """
    file, at, row = fresh_name("file"), fresh_name("at"), fresh_name("row")
    placed = docs.withColumns({file: F.xxhash64("_metadata.file_path"), at: F.col("_metadata.row_index")})
    # The smallest of these stays: by id, then by text, then by place.
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"), file, at)
    groups = jaccard_join.group_similar(placed.select(order.alias(row), "text"), row)
    leaving = stored(groups.where(F.col("component_id") < F.col(row)).select(f"{row}.{file}", f"{row}.{at}"), "near-copies")
    return join_stored(placed, leaving, [file, at], "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of passages; documents of which nothing is left go."""
    cut = suffix_dedup.kept_text(suffix_dedup.remove_repeats(docs, length=PASSAGE))
    return cut.withColumn("n_chars", F.length("text").cast("long")).where("text is null or trim(text) <> ''").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Temper the shares of the sources and shuffle."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and where each token ends in its text."""
    return sentencepiece_spans.encode_documents(docs, jobs.piece_model()).select(
        "doc_id", "n_tokens", "token_ids", "token_ends")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("SentencePiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next reads it."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
