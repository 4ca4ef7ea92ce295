"""Document-level and host-level quality rules, implemented with built-in Spark expressions only.

If most of a host's documents fail the rules, the ones that pass are likely to be low quality too, so the entire
host is rejected. A raw failure rate could reject a host based on a single document. Each rate is therefore shrunk
towards the corpus mean using a beta prior estimated from the between-host variance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    WORD,
    evaluate_once,
    join_lookup,
    materialize_and_count,
    text_or_empty,
    words,
)
from tillhouse.scratch import materialize

SYMBOL = "[#*$%&|<>]"

# Lower and upper bounds on the prior's weight, as an equivalent number of documents.
_PRIOR_WEIGHTS = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Short or repetitive documents fail; symbols and duplicate lines only affect the host rate."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def evaluate_documents(
    docs: DataFrame, host: Column | str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the `compute_document_metrics` columns plus `host_failure_rate`, `host_rejected` and `kept` per row.

    A document is kept unless it fails a base rule or its host is rejected. Documents with a null host are evaluated
    on the base rules only and get a null rate. Rows are not deduplicated, and empty input yields empty output.
    """
    metrics_df = materialize(compute_document_metrics(docs, host, rules))
    host_counts_df, host_count = materialize_and_count(count_failures(metrics_df))
    host_results_df = evaluate_hosts(host_counts_df, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    joined_df = join_lookup(metrics_df, host_results_df, ["host"], host_count).fillna(
        {"host_rejected": False}
    )
    is_kept = F.expr("NOT base_failed AND NOT host_rejected AS kept")
    return joined_df.select(
        *metrics_df.columns, "host_failure_rate", "host_rejected", is_kept
    )


def compute_document_metrics(
    docs: DataFrame, host: Column | str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `host` and quality metrics computed over the full text. Other columns are ignored.

    `n_lines` counts lines containing a word, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts words covered by repeated n-grams, including the first occurrence. `base_failed` rejects
    the document itself, while `rule_failed` counts towards its host's failure rate. Values exactly at a threshold
    pass. Null or empty text scores 0 on every metric and fails.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    word_stats = evaluate_once(
        words(text),
        lambda tokens: F.struct(
            F.size(tokens).alias("count"),
            F.length(F.concat_ws("", tokens)).alias("chars"),
            _count_repeated_words(tokens, rules.repeat_window).alias("repeated"),
        ),
    )
    metrics_df = docs.select(
        "doc_id",
        (F.col(host) if isinstance(host, str) else host).alias("host"),
        word_stats.alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL)).alias("symbols"),
    ).selectExpr(
        "doc_id",
        "host",
        "bigint(words.count) AS n_words",
        "bigint(words.chars) AS word_chars",
        "bigint(symbols) AS n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        "bigint(words.repeated) AS n_repeat_words",
    )

    def exceeds_percent(count_col: str, max_percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > max_percent * F.col(total_col)

    base_failed = (F.col("n_words") < rules.min_words) | exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    symbols_failed = exceeds_percent(
        "n_symbols", rules.max_symbols_per_100_words, "n_words"
    )
    dup_lines_failed = exceeds_percent(
        "n_dup_lines", rules.max_duplicate_line_percent, "n_lines"
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "rule_failed": base_failed | symbols_failed | dup_lines_failed,
        }
    )


def count_failures(metrics_df: DataFrame) -> DataFrame:
    """Return the `documents` and `failures` counts for each non-null `host`."""
    counts = F.count("*").alias("documents"), F.count_if("rule_failed").alias(
        "failures"
    )
    return metrics_df.dropna(subset="host").groupBy("host").agg(*counts)


def evaluate_hosts(
    host_counts_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `host_failure_rate` (posterior mean) and `host_rejected` (rate over threshold) to `count_failures` output."""
    alpha, beta = fit_beta_prior(host_counts_df)
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return host_counts_df.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def fit_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's parameters for host failure rates using the method of moments (Kleinman, 1973).

    The more the host rates vary beyond sampling noise (overdispersion), the lower the prior's weight.
    """
    host_count, documents, failures, weighted_squared_rates, squared_sizes = (
        host_counts_df.selectExpr(
            "count(*)",
            "sum(documents)",
            "sum(failures)",
            "sum(pow(failures, 2) / documents)",
            "sum(pow(documents, 2))",
        ).first()
    )
    if not host_count:
        return 1.0, 1.0
    mean, (min_weight, max_weight) = failures / documents, _PRIOR_WEIGHTS
    variance = mean * (1 - mean)
    overdispersion = (
        weighted_squared_rates - failures * mean - variance * (host_count - 1)
    )
    max_overdispersion = variance * (
        documents - squared_sizes / documents - (host_count - 1)
    )
    weight = (
        min(max(max_overdispersion / overdispersion - 1, min_weight), max_weight)
        if overdispersion > 0
        else max_weight
    )
    return mean * weight, (1 - mean) * weight


def _count_repeated_words(tokens: Column, width: int) -> Column:
    """Count words covered by n-grams that occur more than once. Sorting is skipped if all n-grams are distinct."""
    shifted = (
        F.slice(tokens, offset + 1, F.size(tokens) - width + 1)
        for offset in range(width)
    )
    zipped = F.arrays_zip(*shifted)
    ngrams = F.transform(
        zipped, lambda ngram: F.concat_ws(" ", *(ngram[str(i)] for i in range(width)))
    )

    def count_covered(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        starts = evaluate_once(F.sort_array(indexed), _find_repeat_starts)
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            evaluate_once(starts, lambda ordered: _count_covered_words(ordered, width))
        )

    return F.when(
        F.size(tokens) > width, evaluate_once(ngrams, count_covered)
    ).otherwise(0)


def _find_repeat_starts(ordered: Column) -> Column:
    def is_repeated(entry: Column, i: Column) -> Column:
        return (entry["window"] == F.get(ordered, i - 1)["window"]) | (
            entry["window"] == F.get(ordered, i + 1)["window"]
        )

    return F.sort_array(F.filter(ordered, is_repeated)["start"])


def _count_covered_words(starts: Column, width: int) -> Column:
    new_word_counts = F.transform(
        starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(width))
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda total, count: total + count)
