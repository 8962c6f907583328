"""Quality rules for documents, and a verdict on their hosts.

Two base rules judge each text. A host whose texts fail them often is rejected as a whole: its failure rate is
shrunk towards the corpus by a beta prior fitted to the rates of all hosts, so that a host with few texts is not
condemned by chance. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdbook.llm.tables import join_stored, let, stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Bits that hold a word's position; the rest of a 64-bit key holds a part of the window's hash.
POSITION_BITS = 31


def words_of(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space; none for null."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \\t-\\r]+"))


def count_repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more.

    Windows are sorted by a partial hash first, as plain numbers; only those that share it with another window are
    then compared word by word. The result is exact.
    """
    place = F.lit((1 << POSITION_BITS) - 1).cast("long")

    def equal_to_neighbour(items: Column, key) -> Column:
        return F.filter(items, lambda x, i: F.coalesce(key(x) == key(F.get(items, i - 1)), F.lit(False))
                        | F.coalesce(key(x) == key(F.get(items, i + 1)), F.lit(False)))

    def window(w: Column, i: Column) -> Column:
        return F.struct(F.get(w, i).alias("a"), F.get(w, i + 1).alias("b"), F.get(w, i + 2).alias("c"), i.alias("at"))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def count(w: Column) -> Column:
        keys = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.shiftleft(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), POSITION_BITS).bitwiseOR(i.cast("long"))))
        suspects = let(keys, lambda k: equal_to_neighbour(k, lambda x: F.shiftright(x, POSITION_BITS)))
        windows = F.array_sort(F.transform(suspects, lambda x: window(w, x.bitwiseAND(place).cast("int"))))
        repeated = let(windows, lambda v: equal_to_neighbour(v, lambda x: F.struct(x["a"], x["b"], x["c"])))
        return let(F.sort_array(F.transform(repeated, lambda x: x["at"])), covered)

    return F.coalesce(let(words, lambda w: F.when(F.size(w) >= 3, count(w))), F.lit(0).cast("long"))


def count_repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
            min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """Counts for each text and whether it fails a base rule: too few words, or too many of them repeated.

    A null or empty text has no words and fails. Repeated rows stay, each with its own result.
    """
    body = F.col("body")
    counted = (docs.select(F.col(key).alias("key"), F.col(host).alias("host"), F.col(text).alias("body"))
               .withColumn("words", words_of(body))
               .select("key", "host", F.size("words").cast("long").alias("n_words"),
                       F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
                       F.coalesce(F.regexp_count(body, F.lit(f"[{SYMBOLS}]")), F.lit(0)).cast("long").alias("n_symbols"),
                       count_repeated_lines(body).alias("n_dup_lines"),
                       count_repeated_words(F.col("words")).alias("n_repeat_words")))
    return counted.withColumn("base_failed", (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))


def host_rates(measured: DataFrame) -> DataFrame:
    """Failure rate of each host, shrunk by a beta prior whose mean and spread are those of all hosts' rates.

    With one host, or equal rates everywhere, the prior is so strong that every host gets the common rate.
    """
    hosts = measured.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    hosts = hosts.withColumn("raw_rate", F.col("n_failed") / F.col("n_docs"))
    prior = hosts.agg(F.avg("raw_rate").alias("mean"), F.var_samp("raw_rate").alias("spread")).select(
        "mean", F.when(F.col("spread") > 1e-9, F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("spread") - 1,
                                                         F.lit(1.0))).otherwise(1e9).alias("strength"))
    return hosts.crossJoin(F.broadcast(prior)).select(
        "host", "n_docs", "n_failed",
        ((F.col("n_failed") + F.col("mean") * F.col("strength")) / (F.col("n_docs") + F.col("strength"))).alias("rate"))


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                    max_host_rate: float = 0.5, min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """One row per document: its counts, ``base_failed``, its host's shrunk failure rate, and ``kept``.

    A document is kept if it passes the base rules and its host's rate is at most ``max_host_rate``. Documents
    without a host are judged by the base rules alone. Other columns of ``docs`` are not used and not returned.
    """
    measured = stored(measure(docs, key, text, host, min_words, max_repeated_percent), "measured")
    rates = stored(host_rates(measured).select("host", F.col("rate").alias("host_rate")), "host-rates")
    judged = join_stored(measured, rates, "host", "left")
    return judged.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)).alias("kept"), "host_rate")
