from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_junk,
    make_prose,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import collect_sorted
from tillhouse.llm.corpus import read_table
from tillhouse.scratch import materialize

NOTICE = "All rights are reserved.\nDo not copy this page.\nWrite to us for a licence."
LONG_LINE = make_prose(7, 30_000).replace("\n", " ")
CLEAN = {doc_id: make_prose(doc_id, 20 + doc_id) for doc_id in range(150) if doc_id % 4}
JUNK = {doc_id: make_junk(doc_id) for doc_id in range(150) if not doc_id % 4}
INJECTED_DOCS = {
    200: f"{make_prose(200, 50)}\n{NOTICE}",
    201: f"{NOTICE}\n{make_prose(201, 50)}",
    202: f"{make_prose(200, 50)}\n{NOTICE}",
    203: LONG_LINE,
    204: f"{LONG_LINE} More.",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list]:
    """Collect each stage's output, adding input columns that conflict with the pipeline's own column names."""
    texts = [
        *CLEAN.items(),
        *JUNK.items(),
        *INJECTED_DOCS.items(),
        (1, CLEAN[1]),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in range(150)]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
    )
    docs = read_table(spark, corpus_dir, "documents")
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(
            stage(
                spark,
                with_conflicting_columns(
                    docs, "score", "n_removed_lines", "epoch", "token_ids"
                ),
                corpus_dir,
            )
        )
        stage_outputs[name] = docs.collect()
    return stage_outputs


def texts_after(results: dict[str, list], stage: str) -> dict[int, str]:
    return {row.doc_id: row.text for row in results[stage] if row.doc_id is not None}


def test_quality_classifier_drops_junk_and_keeps_clean_documents(results):
    assert texts_after(results, "quality_classifier") == CLEAN | INJECTED_DOCS


def test_line_dedup_keeps_first_occurrence_of_repeated_lines(results):
    expected = CLEAN | INJECTED_DOCS | {201: make_prose(201, 50)}
    del expected[202]
    assert texts_after(results, "line_dedup") == expected
    assert all(row.n_chars == len(row.text or "") for row in results["line_dedup"])


def test_line_dedup_removes_one_and_two_line_repeats(spark, tmp_path):
    texts = ["a\nb", "a\nb", "c\na\nd", "d"]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, None, len(text)) for doc_id, text in enumerate(texts)
        ],
    )
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    assert collect_sorted(deduped_df, "doc_id", "text", "n_chars") == [
        (0, "a\nb", 3),
        (2, "c\nd", 3),
    ]


def test_near_dedup_keeps_one_document_per_group(results):
    retained_ids = sorted(
        row.doc_id for row in results["simhash_near_dedup"] if row.doc_id is not None
    )
    assert retained_ids == [*CLEAN, 200, 201, 203]


def test_source_mixing_preserves_word_count_and_upsamples_first_source(results):
    before, after = Counter(), Counter()
    for word_counts, stage in (
        (before, "simhash_near_dedup"),
        (after, "source_mixing"),
    ):
        for row in results[stage]:
            word_counts[row.source] += len(words(row.text))
    assert abs(sum(after.values()) - sum(before.values())) <= 1
    assert after["a"] == 3 * before["a"] and after[None] < before[None]


def test_every_mixed_row_is_encoded(results):
    encoded = results["bpe_encoding"]
    assert len(encoded) == len(results["source_mixing"])
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


def test_stages_read_previous_output_from_one_of_two_directories(
    spark, tmp_path, monkeypatch
):
    input_dirs = []

    def append_suffix(spark, docs, sf_dir):
        input_dirs.append(docs.inputFiles()[0].rpartition("/")[0])
        return docs.selectExpr("text || '+' AS text")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("lengthen", append_suffix)] * 5)
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=[(1, "a", None, None, 1)])
    )
    assert result.collect() == [("a+++++",)]
    assert len(set(input_dirs[1:])) == 2


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
