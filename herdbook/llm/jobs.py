"""The corpus operators applied to whole tables: each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.llm import (
    hamming_index,
    jaccard_join,
    lexical_search,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    sentencepiece_spans,
    sharding,
    suffix_dedup,
    url_filters,
)
from herdbook.session import table_path

#: A document is predicted to be good from this score on.
GOOD_SCORE = 0.7
#: Which address spaces the crawl may use.
CRAWL_RULES = (
    url_filters.UrlRule("allow", "org"),
    url_filters.UrlRule("block", "example.org", "/es/"),
    url_filters.UrlRule("block", "example.org", "/en/1"),
    url_filters.UrlRule("allow", "com", "/fr/"),
    url_filters.UrlRule("block", "com", "/de/"),
)
TRAINING_SHARDS = tuple(f"shard-{n:04d}" for n in range(512))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out() -> Column:
    """True for the quarter of document ids that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def piece_model() -> str:
    """Path of the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, rule failures and the verdict for every document."""
    return quality_rules.judge_documents(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once all copies of strings of 400 bytes are cut, the first included."""
    cut = suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"), keep_first=False)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept_bytes")).alias("n_removed"),
                      F.size("removed_runs").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model trained on labelled documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality_classifier.train(docs, read_table(spark, tables_dir, "labels"), usable=~held_out())
    scored = quality_classifier.score_documents(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def tempered_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with source shares tempered towards each other, replicated and in random order."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the training shard it belongs to."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"), TRAINING_SHARDS)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules for its address and its aliases."""
    return url_filters.judge_urls(read_table(spark, tables_dir, "pages"), CRAWL_RULES)


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.group_similar(read_table(spark, tables_dir, "documents"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors for every hundredth id."""
    return hamming_index.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids, of where the tokens end in the text, and of the decoded text."""
    pieces = sentencepiece_spans.encode_documents(read_table(spark, tables_dir, "documents"), piece_model())
    return pieces.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
                         F.sha2("token_ends", 256).alias("ends_sha256"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match the words of each benchmark item best."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
