from __future__ import annotations

import random

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from tillhouse.llm import queries
from tillhouse.llm.lines import remove_repeated_lines


def expected_deduplicated_texts(rows, width: int) -> list[tuple]:
    seen_windows, expected = set(), []
    for doc_id, text in sorted(rows):
        lines, duplicate_positions = (text or "").split("\n"), set()
        nonblank_lines = [
            (line_no, stripped)
            for line_no, line in enumerate(lines)
            if (stripped := line.strip(" \t\r\v\f"))
        ]
        for start in range(len(nonblank_lines) - width + 1):
            window = tuple(
                stripped for _, stripped in nonblank_lines[start : start + width]
            )
            if window in seen_windows:
                duplicate_positions.update(range(start, start + width))
            seen_windows.add(window)
        removed_line_nos = {
            line_no
            for pos in duplicate_positions
            for line_no in range(
                nonblank_lines[pos][0],
                nonblank_lines[pos + (pos + 1 in duplicate_positions)][0] + 1,
            )
        }
        deduplicated_text = "\n".join(
            line
            for line_no, line in enumerate(lines)
            if line_no not in removed_line_nos
        )
        expected.append((doc_id, text and deduplicated_text, len(removed_line_nos)))
    return expected


@pytest.mark.parametrize("width", [1, 2, 3, 5])
def test_removes_all_duplicate_line_runs(spark, width):
    rng = random.Random(width)
    line_pool = ["menu", " menu\r", "", "a", "b", "é", *map(str, range(20))]
    weights = [30, 5, 5, 15, 15, 5] + [1] * 20
    texts = [
        "\n".join(rng.choices(line_pool, weights, k=rng.randint(1, 25)))
        for _ in range(120)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *texts[:5],
                "\n".join(str(i % 9000) for i in range(20_000)),
            ]
        )
    )
    result_df = remove_repeated_lines(make_documents(spark, rows), width)
    assert collect_sorted(
        result_df, "doc_id", "text", "n_removed_lines"
    ) == expected_deduplicated_texts(rows, width)


def test_query_matches_brute_force(spark, medium_dir):
    expected = expected_deduplicated_texts(
        read_parquet_rows(medium_dir, "documents", "doc_id", "text"), 1
    )
    assert (
        collect_sorted(
            queries.line_dedup(spark, medium_dir), "doc_id", "text", "n_removed_lines"
        )
        == expected
    )
    assert any(n_removed for *_, n_removed in expected)


def test_keeps_only_first_occurrence_of_boilerplate_line(spark):
    # The copyright notice is synthetic test data.
    rows = [
        (doc_id, f"top {doc_id}\nAll rights reserved.\nend {doc_id}")
        for doc_id in range(30)
    ]
    assert collect_sorted(
        remove_repeated_lines(make_documents(spark, rows)),
        "doc_id",
        "text",
        "removed_runs",
    ) == [
        (*rows[0], []),
        *((doc_id, f"top {doc_id}\nend {doc_id}", [(1, 2)]) for doc_id in range(1, 30)),
    ]


@pytest.mark.parametrize("length", [1, 60])
def test_removes_duplicate_line_regardless_of_length(spark, length):
    line = make_prose(1, length).replace("\n", " ")
    docs = make_documents(spark, [(1, f"a\n{line}\nb"), (2, line)])
    assert collect_sorted(
        remove_repeated_lines(docs), "doc_id", "text", "n_removed_lines"
    ) == [
        (1, f"a\n{line}\nb", 0),
        (2, "", 1),
    ]


def test_removes_all_lines_of_duplicate_two_line_document(spark):
    docs = make_documents(spark, [(1, "a\nb"), (2, "a\nb"), (3, "x\n a\n\nb\r\ny\nx")])
    assert collect_sorted(
        remove_repeated_lines(docs), "doc_id", "text", "removed_runs"
    ) == [
        (1, "a\nb", []),
        (2, "", [(0, 2)]),
        (3, "x\ny", [(1, 4), (5, 6)]),
    ]


def test_merges_adjacent_long_and_short_runs(spark):
    docs = make_documents(
        spark, [(1, "a\nb\nc"), (2, "d"), (None, "x\na\nb\nc\n\nd\ny\nb")]
    )
    assert collect_sorted(
        remove_repeated_lines(docs), "doc_id", "text", "removed_runs"
    ) == [
        (1, "a\nb\nc", []),
        (2, "d", []),
        (None, "x\ny", [(1, 6), (7, 8)]),
    ]


@pytest.mark.parametrize(
    ("min_lines", "short_run"), [(1, ("z", [(0, 2)])), (3, ("a\nb\nz", []))]
)
def test_handles_duplicate_rows_null_ids_and_conflicting_columns(
    spark, min_lines, short_run
):
    rows = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (2, "x\n\na\nb\n\nc\nd\n\ny"),
        (3, "a\nb\nz"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "removed_runs", "starts", "doc_key", "fingerprint"
    )
    assert collect_sorted(
        remove_repeated_lines(docs, min_lines),
        "doc_id",
        "text",
        "removed_runs",
        "starts",
    ) == [
        (1, "a\nb\nc\nd", [], "extra"),
        (1, "a\nb\nc\nd", [], "extra"),
        (2, "x\n\n\ny", [(2, 7)], "extra"),
        (3, *short_run, "extra"),
        (None, "", [(0, 3)], "extra"),
    ]


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []
