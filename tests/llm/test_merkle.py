from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted
from tillhouse.llm import merkle


def compute_diffs(spark, pairs):
    pairs_df = make_df(
        spark,
        "number bigint, a string, b string",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    trees_df = merkle.with_merkle_tree(
        merkle.with_merkle_tree(pairs_df, "a", "own"), "b", "other"
    )
    diff_rows = (
        merkle.with_tree_diff(trees_df, "own", "other").orderBy("number").collect()
    )
    return [
        (row.difference.likeness, [tuple(edit) for edit in row.difference.edits])
        for row in diff_rows
    ]


def test_root_hashes_match_iff_texts_match(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "ab",
        "a\nb",
        make_prose(1, 200_000),
        make_prose(1, 200_000) + ".",
    ]
    roots = [
        root
        for _, root in collect_sorted(
            merkle.with_merkle_tree(make_documents(spark, enumerate(texts))),
            "doc_id",
            "tree.root",
        )
    ]
    normalized_texts = [text or "" for text in texts]
    assert [roots.index(root) for root in roots] == [
        normalized_texts.index(text) for text in normalized_texts
    ]


def test_insertion_changes_only_one_or_two_sections(spark):
    lines = [f"paragraph {i}" for i in range(400)]
    texts = ["\n".join(lines), "\n".join([*lines[:7], "new", *lines[7:]])]
    (_, before), (_, after) = collect_sorted(
        merkle.with_merkle_tree(make_documents(spark, enumerate(texts))),
        "doc_id",
        "tree.sections",
    )
    assert len(before) > 20 and sum(section.size for section in before) == 400
    assert 1 <= len(set(after) - set(before)) <= 2


def test_edit_offsets_are_in_code_points(spark):
    assert compute_diffs(
        spark,
        [
            ("😀é\nold\nolder\nend", "😀é\nnew\nend"),
            ("a\na\na", "a"),
            ("a\nb", "b\na"),
            (None, ""),
            ("x", None),
        ],
    ) == [(0.5, [(3, 12)]), (0.5, [(2, 5)]), (1.0, []), (1.0, []), (0.0, [(0, 1)])]


def test_similarity_matches_brute_force(spark):
    rng = random.Random(0)
    paragraph_pool = ["", " ", *(make_prose(seed, 3) for seed in range(12))]
    pairs = [
        ["\n".join(rng.choices(paragraph_pool, k=rng.randint(1, 60))) for _ in range(2)]
        for _ in range(60)
    ]
    for (a, b), (similarity, edits) in zip(
        pairs, compute_diffs(spark, pairs), strict=True
    ):
        shared_chars = sum(
            len(line) + 1
            for line in (Counter(a.split("\n")) & Counter(b.split("\n"))).elements()
        )
        assert similarity == pytest.approx(2 * shared_chars / (len(a) + len(b) + 2))
        assert sum(end - start + 1 for start, end in edits) == len(a) + 1 - shared_chars


def test_compares_snapshots_without_text_column(spark):
    before_df = make_documents(
        spark, [(1, "a\nb"), (2, "same"), (2, "same"), (3, "gone"), (None, "x")]
    )
    after_df = make_documents(
        spark, [(1, "a\nc"), (2, "same"), (4, "new"), (None, "y")]
    )
    changed_df = merkle.find_changed_documents(
        *(merkle.with_merkle_tree(df).drop("text") for df in (before_df, after_df))
    )
    assert collect_sorted(changed_df) == [(1, 0.5, [(2, 3)])]


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [(None, "a"), (None, "a")]), "tree", "root"
    )
    first, second = merkle.with_merkle_tree(docs).collect()
    assert first == second and first.root == "extra" and len(first.tree.root) == 64
    assert (
        merkle.with_tree_diff(
            merkle.with_merkle_tree(make_documents(spark, [])), "tree", "tree"
        ).collect()
        == []
    )
