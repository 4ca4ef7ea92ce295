from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_prose,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_sorted
from tillhouse.llm.mixing import (
    MixtureConfig,
    round_robin_weights,
    mix,
    named_weights,
    plan_mix,
)

SCHEMA = "doc_id bigint, text string, source string"
MIXTURE = MixtureConfig(round_robin_weights([5, 2, 1]))

# Sources sort by code point as B, a, hot, ～, 😀, null. UTF-16 code unit order would put the emoji before the tilde.
ROWS = [
    *((i, make_prose(i, 5 + i % 40), "hot") for i in range(300)),
    *((300 + i, make_prose(i, 30), ["a", "～", "😀", None][i % 4]) for i in range(120)),
    *((500 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)),
    (None, "a very small source", "B"),
    (600, make_prose(0, 20_000), "～"),
]
WEIGHTS = {"B": 5, "a": 2, "hot": 1, "～": 5, "😀": 2, None: 1}


def expected_targets(source_sizes: Counter, weights: dict) -> dict:
    targets, remaining_budget, uncapped_weights = (
        {},
        sum(source_sizes.values()),
        dict(weights),
    )
    while True:
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped_sources = [
            source
            for source in uncapped_weights
            if allocations[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            remaining_budget -= targets[source]
            del uncapped_weights[source]


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(make_df(spark, SCHEMA, ROWS), MIXTURE).collect()


def test_each_source_matches_its_word_budget(plan):
    source_sizes = Counter()
    sampled_counts = Counter()
    for _, text, source in ROWS:
        source_sizes[source] += len(words(text))
    targets = expected_targets(source_sizes, WEIGHTS)
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(words(text)) for doc_id, text, _ in ROWS
    }
    for row in plan:
        sampled_counts[row.source] += row.taken
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert (
        max(
            Counter(
                row.source for row in plan if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


def test_plan_is_independent_of_partitioning_and_conflicting_columns(
    spark, plan, many_slices
):
    docs = with_conflicting_columns(
        make_df(spark, SCHEMA, ROWS[::-1]), "size", "key", "group", "cut", "taken"
    ).repartition(5)
    assert Counter(plan_mix(docs, MIXTURE).collect()) == Counter(plan)


def test_mixed_word_counts_match_plan(spark, plan):
    mixed_df = mix(
        with_conflicting_columns(make_df(spark, SCHEMA, ROWS), "epoch", "key", "cut"),
        MIXTURE,
    )
    original_texts = {doc_id: text for doc_id, text, _ in ROWS}
    sampled_counts = Counter()
    for row in mixed_df.collect():
        assert (
            original_texts[row.doc_id].startswith(row.text)
            and row.cut == "extra"
            and 1 <= row.epoch <= 3
        )
        sampled_counts[row.doc_id] += len(words(row.text))
    assert sampled_counts == {row.doc_id: row.taken for row in plan if row.taken}
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_duplicate_rows_split_budget_and_unweighted_source_is_not_sampled(spark):
    docs = make_df(
        spark,
        SCHEMA,
        [(1, "a b c d", "x"), (1, "a b c d", "x"), (2, "e f g h", "y"), (3, None, "z")],
    )
    plan_df = plan_mix(docs, MixtureConfig(named_weights({"x": 1, "z": 9})))
    assert collect_sorted(plan_df, "doc_id", "target", "taken") == [
        (1, 12.0, 6),
        (1, 12.0, 6),
        (2, 0.0, 0),
        (3, 0.0, 0),
    ]


def test_empty_input(spark):
    assert plan_mix(make_df(spark, SCHEMA, []), MIXTURE).collect() == []
