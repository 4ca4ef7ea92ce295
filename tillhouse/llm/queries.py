"""Queries that apply each corpus operator to a full table in a corpus directory."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    corpus,
    host_rules,
    lines,
    mixing,
    pseudonyms,
    simhash,
    substrings,
    urls,
)
from tillhouse.llm.corpus import read_table
from tillhouse.llm.documents import normalize_whitespace

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tillhouse.pseudonyms.secret"
_DEMO_KEY = "a public key for trial runs"


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with sources weighted 5, 2 and 1 in turn."""
    return mixing.plan_mix(read_table(spark, sf_dir, "documents"), corpus.MIXTURE)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out of training."""
    scored = corpus.with_quality_score(read_table(spark, sf_dir, "documents"), sf_dir)
    predicted = (F.col("score") >= corpus.MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        corpus.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate spans of 20 or more words; return each document's word counts and a hash of its remaining text."""
    deduplicated = substrings.remove_repeated_spans(
        read_table(spark, sf_dir, "documents"), corpus.MIN_REPEATED_WORDS
    )
    digest = F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def pseudonymized_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize the personal data in each text, using the key configured in `PSEUDONYM_KEY_SETTING`."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY)
    if key == _DEMO_KEY:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    pseudonymized = pseudonyms.pseudonymize(read_table(spark, sf_dir, "documents"), key)
    return pseudonymized.select("doc_id", "text", "n_replaced", "replaced_spans")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and of the decoded text."""
    tokenized = corpus.with_tokens(read_table(spark, sf_dir, "documents"))
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and runs of lines; return each remaining text and the positions of the removed lines."""
    deduplicated = lines.remove_repeated_lines(read_table(spark, sf_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_removed_lines", "removed_runs")


def host_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result. Documents have no URL, so `source` is the host."""
    evaluated = host_rules.evaluate_documents(
        read_table(spark, sf_dir, "documents"), host="source"
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host", "host_failure_rate"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on the rules that match its URL or its aliases."""
    rule_structs = (F.struct(*map(F.lit, rule)) for rule in corpus.URL_RULES)
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*rule_structs)))
        .toDF("verdict", "host", "path")
    )
    return urls.classify_urls(read_table(spark, sf_dir, "pages"), rules)
