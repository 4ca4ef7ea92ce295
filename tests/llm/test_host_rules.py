from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_junk,
    make_prose,
    read_parquet_rows,
    with_conflicting_columns,
    words,
)
from tests.support import executed_plan, make_df, collect_sorted
from tillhouse.llm import host_rules, queries

SCHEMA = "doc_id bigint, text string, site string"
METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_metrics(doc_id: int, text: str | None) -> tuple:
    word_list = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(word_list[start : start + 5]) for start in range(len(word_list) - 4)
    ]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(word_list) < 10 or 100 * n_repeat_words > 20 * len(word_list)
    return (
        doc_id,
        len(word_list),
        sum(map(len, word_list)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force_without_python_udfs(spark):
    rng = random.Random(0)
    text_at_threshold = f"a b c d e {' '.join(map(str, range(40)))} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        text_at_threshold,
        "x\nx\r\nx\n \n \n#|",
        make_prose(0, 60_000) * 2,
        make_junk(1),
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randint(0, 30)))
        for _ in range(80)
    ]
    metrics_df = host_rules.compute_document_metrics(
        make_df(spark, SCHEMA, [(*row, "x") for row in enumerate(texts)]), "site"
    )
    assert collect_sorted(metrics_df, *METRIC_COLUMNS) == [
        expected_metrics(*row) for row in enumerate(texts)
    ]
    assert "Python" not in executed_plan(metrics_df.limit(1))


def test_query_matches_brute_force(spark, small_dir):
    expected = sorted(
        expected_metrics(*row)
        for row in read_parquet_rows(small_dir, "documents", "doc_id", "text")
    )
    actual = collect_sorted(
        queries.host_quality_rules(spark, small_dir), *METRIC_COLUMNS, "kept"
    )
    assert actual == [(*row, not row[-1]) for row in expected]


def test_host_rejection_uses_smoothed_failure_rate(spark):
    counts_by_site = {
        "farm": (36, 4),
        "unlucky": (2, 1),
        None: (9, 1),
        **{f"site{i}": (2, 28) for i in range(30)},
    }
    rows = [
        (None, text, site)
        for site, (n_failing, n_passing) in counts_by_site.items()
        for text in [None] * n_failing + [make_prose(1, 30)] * n_passing
    ]
    docs = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "host", "words", "lines", "kept", "documents"
    )
    evaluated_rows = host_rules.evaluate_documents(docs, "site").collect()
    assert len(evaluated_rows) == len(rows)
    kept_counts = Counter(row.host for row in evaluated_rows if row.kept)
    assert kept_counts == {
        site: n_passing
        for site, (_, n_passing) in counts_by_site.items()
        if site != "farm"
    }
    failure_rates = {row.host: row.host_failure_rate for row in evaluated_rows}
    assert (
        failure_rates["site0"]
        < failure_rates["unlucky"]
        < 0.5
        < failure_rates["farm"]
        < 0.9
        and failure_rates[None] is None
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 80, 4000)
    hosts_df = make_df(
        spark,
        "documents bigint, failures bigint",
        zip(doc_counts, rng.binomial(doc_counts, rng.beta(2, 10, 4000))),
    )
    assert host_rules.fit_beta_prior(hosts_df) == pytest.approx((2, 10), rel=0.15)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, make_prose(1, 30), "only")],
        [(1, make_prose(1, 30), "a"), (2, None, "b")],
    ],
)
def test_handles_too_few_hosts_to_fit_prior(spark, rows):
    evaluated_df = host_rules.evaluate_documents(make_df(spark, SCHEMA, rows), "site")
    assert collect_sorted(evaluated_df, "doc_id", "kept") == [
        (doc_id, text is not None) for doc_id, text, _ in rows
    ]
