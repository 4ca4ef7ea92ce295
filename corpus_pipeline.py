"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes the SparkSession, the output of the previous stage, and the corpus directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import corpus, lines, mixing, simhash
from tillhouse.llm.commands import run_command
from tillhouse.llm.documents import WORD
from tillhouse.scratch import alternate_scratch_folders, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty text, and duplicate rows get the same score. If no document is labelled, all are kept.
    """
    scored_df = corpus.with_quality_score(docs, sf_dir)
    return scored_df.filter(F.col("score") >= corpus.MIN_QUALITY_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose all their words as a result.

    Texts that were already null or empty pass through, and duplicate rows of a document are not collapsed.
    """
    is_unchanged = F.col("n_removed_lines") == 0
    deduplicated_df = lines.remove_repeated_lines(docs)
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    # Filter with explode: predicate pushdown would make a plain filter evaluate the line removal twice.
    n_chars_if_kept = F.when(is_unchanged | F.col("text").rlike(WORD), F.array(n_chars))
    return deduplicated_df.withColumn("n_chars", F.explode(n_chars_if_kept)).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. All null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share of the word count.

    Upsampled copies keep the original document id. Texts with no words are dropped.
    """
    mixed_df = mixing.mix(docs.select(*DOCUMENT_COLUMNS), corpus.MIXTURE)
    return mixed_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with SHA-256 digests of the ids and the decoded text. Null text has no tokens."""
    return corpus.with_tokens(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "source", "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch folder.

    Each result overwrites the one from two stages earlier, so at most two copies of the corpus are stored at a time.
    Every stage ignores columns outside the document schema and returns empty output for empty input.
    """
    docs = corpus.read_table(spark, sf_dir, "documents")
    for (_, stage), folder in zip(STAGES, alternate_scratch_folders(spark, "stage")):
        docs = materialize(stage(spark, docs, sf_dir), into=folder)
    return docs


if __name__ == "__main__":
    run_command({"pipeline": run})
