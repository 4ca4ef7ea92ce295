from __future__ import annotations

import zlib
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_junk,
    make_prose,
    read_parquet_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, collect_sorted
from tillhouse.llm import classifier, queries
from tillhouse.llm.boosting import BoostingParams, grow_forest
from tillhouse.llm.text_statistics import FEATURE_NAMES, compute_statistics

LABELS = "doc_id bigint, quality bigint"
TEXTS = [
    make_prose(doc_id, 20 + doc_id) if doc_id % 4 else make_junk(doc_id)
    for doc_id in range(200)
]
QUALITY_LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]


def test_computes_statistics_for_short_text():
    _, features, null_features = compute_statistics(
        pa.array(["other words", "Go go go go.\n\n#1 é\n#1 é", None])
    )
    expected = {
        "words": 8,
        "symbols": 2 / 26,
        "capitalised_words": 1 / 8,
        "distinct_words": 5 / 8,
        "commonest_word": 2 / 8,
        "doubled_words": 1 / 8,
        "distinct_word_triples": 1,
        "distinct_lines": 2 / 3,
        "finished_lines": 1 / 3,
    }
    assert {
        name: features[FEATURE_NAMES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not null_features.any()


def test_statistics_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, *TEXTS[:8]]
    unbatched = [compute_statistics(pa.array([text], pa.string()))[0] for text in texts]
    assert np.array_equal(compute_statistics(pa.array(texts)), unbatched)


def test_forest_learns_feature_interaction_and_matches_manual_tree_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4)).astype(np.float32)
    targets = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.2)).astype(float)
    forest = grow_forest(
        features[:2000], targets[:2000], BoostingParams(trees=30, depth=3)
    )
    scores = forest.probabilities(features[2000:])
    assert np.mean((scores > 0.5) == targets[2000:]) > 0.96

    for row, score in zip(features[2000:2020], scores):
        margin = forest.prior
        for split_features, thresholds, leaf_values in zip(
            forest.feature, forest.threshold, forest.leaf
        ):
            node = 0
            while node < len(split_features):
                node = 2 * node + (
                    2 if row[split_features[node]] > thresholds[node] else 1
                )
            margin += leaf_values[node - len(split_features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(read_parquet_rows(medium_dir, "labels", "doc_id", "quality"))
    scored_rows = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    docs = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(TEXTS)]
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, label in QUALITY_LABELS
    ]
    folders = (
        write_corpus(tmp_path_factory.mktemp("c"), documents=docs, labels=labels)
        for labels in (QUALITY_LABELS, flipped_labels)
    )
    original_scores, flipped_scores = (
        collect_sorted(queries.quality_scores(spark, folder)) for folder in folders
    )
    assert original_scores == flipped_scores


def test_scores_edge_case_rows_and_caps_training_sample(spark):
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (1, TEXTS[1]),
        (1, "another"),
        (900, make_prose(0, 200_000)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*enumerate(TEXTS), *edge_case_rows]),
        "score",
        "target",
        "features",
        "quality",
    )
    labels_df = make_df(
        spark,
        LABELS,
        [*QUALITY_LABELS, (1, 1), (None, 0), (2, None), (3, 7), (5000, 0)],
    )
    with mock.patch.object(
        classifier, "grow_forest", wraps=grow_forest
    ) as grow_forest_spy:
        scored_rows = classifier.with_score(
            docs, classifier.fit_classifier(docs, labels_df, max_rows=150)
        ).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert len(grow_forest_spy.call_args.args[0]) == 150 and len(scored_rows) == len(
        TEXTS
    ) + len(edge_case_rows)
    assert all(
        0 <= row.score <= 1 and row.score == scores[row.text] for row in scored_rows
    )
    assert scores[None] == scores[""] and scores[make_prose(0, 200_000)] > 0.5
    assert [int(scores[text] > 0.5) for text in TEXTS] == [
        label for _, label in QUALITY_LABELS
    ]


def test_empty_labels_and_empty_input(spark):
    docs = make_documents(spark, [(1, "a")])
    forest = classifier.fit_classifier(docs, make_df(spark, LABELS, []))
    assert collect_sorted(classifier.with_score(docs, forest), "score") == [(0.5,)]
    assert classifier.with_score(make_documents(spark, []), forest).collect() == []
