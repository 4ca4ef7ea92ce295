"""Shared conventions for corpus operators: word splitting, document ordering and result columns.

Operators read `doc_id` and `text`. Ids may be null or duplicated: rows with the same id and text are
treated as one document and all receive its result. Documents are ordered by id, nulls last, with
`doc_key` as the tiebreaker. A result column replaces any input column of the same name.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    adaptive_skew_join,
)
from tillhouse.scratch import materialize_and_measure

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def normalize_whitespace(name: str) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return F.trim(
        F.regexp_replace(text_or_empty(name), rf"{SPACE}{{2,}}|[\x09-\x0D]", " ")
    )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def doc_key() -> Column:
    """Hash the id and text to distinguish documents with duplicate or null ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `doc_key` and `text`, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        doc_key().alias("doc_key"),
        text_or_empty().alias("text"),
    )


def corpus_order(*within: str) -> Column:
    """Build a struct sort key that orders by `doc_id` (nulls last), `doc_key`, then the `within` columns."""
    return F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "doc_key", *within)


def temp_column_name() -> str:
    """Generate a unique name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_derived(
    rows: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate the expensive expression `value` once and add the columns that `derive` builds from it."""
    name = temp_column_name()
    return (
        rows.withColumn(name, value).withColumns(dict(derive(F.col(name)))).drop(name)
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, name: str, result_size: int
) -> DataFrame:
    """Left-join `results` to `docs` as the struct column `name`, which is null for unmatched documents.

    `results` must be unique on `doc_id` and `doc_key`. `result_size` is its measured size in rows
    or list elements. Small results are broadcast to avoid shuffling the texts.
    """
    packed = broadcast_if_small(results.select(F.struct("*").alias(name)), result_size)
    result = F.col(name)
    return docs.join(
        packed,
        F.col("doc_id").eqNullSafe(result["doc_id"]) & (doc_key() == result["doc_key"]),
        "left",
    )


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    row_count: int,
    how: str = "left",
) -> DataFrame:
    """Join a narrow lookup table of `row_count` rows. Broadcast it if small; otherwise split skewed keys."""
    if row_count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(on), how)
    return adaptive_skew_join(rows, table, on, how)


def materialize_and_count(
    rows: DataFrame, size: str = "count(*)"
) -> tuple[DataFrame, int]:
    """Materialize `rows` in the shared scratch folder, computing the `size` aggregate in the same pass."""
    materialized, metrics = materialize_and_measure(rows, size=size)
    return materialized, metrics["size"] or 0
