"""Table access and preprocessing settings for a corpus folder, which holds one `<name>.parquet` per table."""

from __future__ import annotations

import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.bpe import BpeTokenizer
from tillhouse.llm.classifier import fit_classifier, with_score
from tillhouse.llm.documents import temp_column_name, with_derived
from tillhouse.llm.mixing import MixtureConfig, round_robin_weights
from tillhouse.llm.workers import make_arrow_udf

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint",
    "pages": "page_id bigint, url string, html string",
}

MIN_QUALITY_SCORE = 0.3
MIN_REPEATED_WORDS = 20
MIXTURE = MixtureConfig(round_robin_weights([5, 2, 1]), share=1.0, max_epochs=3)
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

_TOKEN_DIGEST_SCHEMA = (
    "token_ids array<int>, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{corpus_dir}/{name}.parquet")


def held_out() -> Column:
    """Check whether `doc_id` is in the 20% holdout set for classifier evaluation. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def with_quality_score(docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Add `score` from a classifier trained on the corpus labels, excluding the holdout set."""
    labels = read_table(docs.sparkSession, corpus_dir, "labels").filter(~held_out())
    return with_score(docs, fit_classifier(docs, labels))


def with_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add `token_ids`, `n_tokens`, and SHA-256 digests of the ids and decoded text for comparing runs.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer = BpeTokenizer(
        docs.sparkSession,
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    # Spark runs this in the same Python worker as the round-trip UDF, so decoded text is never sent to the JVM.
    digest_udf = make_arrow_udf(
        docs.sparkSession, _digest_round_trips, _TOKEN_DIGEST_SCHEMA
    )
    fields = ("token_ids", "n_tokens", "ids_sha256", "decoded_sha256")
    name = temp_column_name()
    tokenized = tokenizer.round_trip(docs, name=name)
    return with_derived(
        tokenized,
        digest_udf(name),
        lambda result: {field: result[field] for field in fields},
    ).drop(name)


def _digest_round_trips(trips: pa.StructArray) -> pa.Array:
    ids, decoded = trips.flatten()
    ids_text = pc.binary_join(ids.cast(pa.list_(pa.string())), " ")
    counts = ids.value_lengths().cast(pa.int64())
    return arrays.make_struct_array(
        token_ids=ids,
        n_tokens=counts,
        ids_sha256=_sha256(ids_text),
        decoded_sha256=_sha256(decoded),
    )


def _sha256(texts: pa.Array) -> pa.Array:
    return pa.array(
        [sha256(text.as_buffer()).hexdigest() for text in texts], pa.string()
    )
