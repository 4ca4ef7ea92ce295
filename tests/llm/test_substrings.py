from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    read_parquet_rows,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted
from tillhouse.llm import queries
from tillhouse.llm.documents import keyed_texts
from tillhouse.llm.passages import find_candidate_passages
from tillhouse.llm.substrings import remove_repeated_spans
from tillhouse.llm.suffix_automaton import SuffixAutomaton


def expected_deduplicated_words(rows, width: int) -> dict[int, list[str]]:
    seen, words_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        tokens, removed_positions = words(text), set()
        for start in range(len(tokens) - width + 1):
            window = tuple(tokens[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        words_by_doc[doc_id] = [
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        ]
    return words_by_doc


def make_overlapping_corpus() -> list[tuple]:
    """Build a corpus of duplicates, overlapping excerpts, periodic texts and small-vocabulary texts with chance repeats."""
    rng = random.Random(1)
    base_words = words(make_prose(1, 3000))
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(base_words),
        "\n".join(base_words),
        "a " * 21,
        "b c " * 400,
        "d " * 20,
    ]
    for i in range(60):
        start = rng.randrange(400)
        texts.append(
            f"{make_prose(100 + i, 25)} {' '.join(base_words[start : start + rng.randint(15, 60)])} {i}"
        )
        texts.append(" ".join(rng.choices("xy", [9, 1], k=rng.randint(0, 80))))
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@settings(deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=40),
    st.lists(st.text("abcd", max_size=15), max_size=4),
    st.integers(1, 4),
)
def test_matching_statistics_match_brute_force(reference, query_texts, width):
    def to_symbols(text):
        return np.array(list(text.encode()), np.int64)

    automaton = SuffixAutomaton(to_symbols(reference))
    lengths, states = automaton.matching_statistics(
        to_symbols("".join(query_texts)), np.cumsum([0, *map(len, query_texts)])
    )
    prefixes = [text[:end] for text in query_texts for end in range(1, len(text) + 1)]
    for prefix, length, first_end in zip(
        prefixes, lengths, automaton.first_ends(width)[states], strict=True
    ):
        assert length == max(
            size
            for size in range(len(prefix) + 1)
            if prefix[len(prefix) - size :] in reference
        )
        assert (
            length < width or first_end == reference.index(prefix[-width:]) + width - 1
        )


@pytest.mark.parametrize(
    "width, plan",
    [
        (20, {}),
        (20, {"shard_words": 300, "broadcast_words": 0, "many_uses": 8}),
        (3, {"shard_words": 2000, "many_uses": 8}),
        (1, {"shard_words": 500, "broadcast_words": 0}),
    ],
)
def test_every_plan_matches_brute_force(spark, width, plan):
    rows = make_overlapping_corpus()
    result = remove_repeated_spans(make_documents(spark, rows), width, **plan).collect()
    assert {
        row.doc_id: words(row.text) for row in result
    } == expected_deduplicated_words(rows, width)
    for row in result:
        assert row.n_removed == row.n_words - len(words(row.text))
        assert row.n_removed == sum(end - start for start, end in row.removed_spans)
        assert all(
            left.end < right.start
            for left, right in zip(row.removed_spans, row.removed_spans[1:])
        )


def test_substring_dedup_matches_brute_force(spark, medium_dir):
    rows = read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    word_counts = {doc_id: len(words(text)) for doc_id, text in rows}
    assert collect_sorted(queries.substring_dedup(spark, medium_dir)) == [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(deduped),
            sha256(" ".join(deduped).encode()).hexdigest(),
        )
        for doc_id, deduped in expected_deduplicated_words(rows, 20).items()
    ]


def test_common_phrase_does_not_cause_label_skew(spark):
    rows = [
        (
            doc_id,
            f"{make_prose(doc_id, 20)} {make_prose(-1000, 19)} {make_prose(-doc_id - 1, 20)}",
        )
        for doc_id in range(200)
    ]
    label_counts = (
        find_candidate_passages(
            keyed_texts(make_documents(spark, rows)), 20, many_uses=50
        )
        .groupBy("label")
        .count()
    )
    assert max(count for _, count in label_counts.collect()) <= 50


def test_heavily_duplicated_text_is_not_split_into_single_windows(spark):
    duplicates_df = keyed_texts(
        make_documents(spark, [(doc_id, make_prose(0, 300)) for doc_id in range(100)])
    )
    assert (
        find_candidate_passages(duplicates_df, 20, many_uses=50).count() < 100 * 300 / 5
    )


def test_handles_duplicate_rows_null_ids_long_texts_and_conflicting_columns(spark):
    long_text = make_prose(2, 100_000)
    rows = [
        (None, "a b c"),
        (7, "x  a b\tc\ny"),
        (7, "x  a b\tc\ny"),
        (8, " q a\nb c  r"),
        (9, None),
        (10, long_text),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "n_words", "doc_key", "spans", "shard"
    )
    result = remove_repeated_spans(docs, 3)
    actual = collect_sorted(result, "doc_id", "text", "removed_spans", "doc_key")
    assert (
        words(actual.pop(4)[1]) == expected_deduplicated_words([(10, long_text)], 3)[10]
    )
    assert actual == [
        (7, "x  a b\tc\ny", [], "extra"),
        (7, "x  a b\tc\ny", [], "extra"),
        (8, " q r", [(1, 4)], "extra"),
        (9, None, [], "extra"),
        (None, "", [(0, 3)], "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents(spark, [])).collect() == []
