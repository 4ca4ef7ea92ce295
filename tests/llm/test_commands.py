from __future__ import annotations

import runpy

import pyarrow as pa
from pyspark import TaskContext

from tests.llm.samples import make_documents, make_prose, write_corpus
from tests.support import collect_sorted
from tillhouse.llm.lines import remove_repeated_lines
from tillhouse.llm.workers import make_arrow_udf


def test_cli_runs_named_query_and_writes_to_output_path(spark, tmp_path, monkeypatch):
    folder = write_corpus(tmp_path, documents=[(1, "too short", "en", "web", 9)])
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "host_quality_rules", "--corpus", folder, "--output", f"{folder}/out"],
    )
    runpy.run_module("tillhouse.llm", run_name="__main__")
    assert collect_sorted(spark.read.parquet(f"{folder}/out"), "doc_id", "kept") == [
        (1, False)
    ]


def test_task_retries_do_not_change_results(spark):
    def fail_on_first_attempt(texts: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up failure")
        return texts

    docs = make_documents(
        spark, [(doc_id, make_prose(doc_id % 5, 200)) for doc_id in range(20)]
    )
    flaky_df = docs.withColumn(
        "text", make_arrow_udf(spark, fail_on_first_attempt, "string")("text")
    )
    assert collect_sorted(remove_repeated_lines(flaky_df)) == collect_sorted(
        remove_repeated_lines(docs)
    )
