"""Line-level deduplication using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum line hash in each window is its fingerprint, so two copies of a run at least one window long always share
one. Positions are joined on fingerprint, and those with a match are extended backwards and forwards over the
surrounding lines. All positions of a fingerprint are extended together and compared with the earliest identical
window, never pairwise, so a line that appears in a third of all documents costs no more than any other.

A run shorter than the window may have no fingerprint. Lines outside the long runs are therefore counted by hash,
and each is compared with the first occurrence of that hash, however short or rare the line is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    corpus_order,
    keyed_texts,
    temp_column_name,
    materialize_and_count,
    with_derived,
    join_document_results,
)
from tillhouse.llm.workers import make_arrow_udf, prepare_workers, release_memory
from tillhouse.operators.joins import repeats, adaptive_skew_join
from tillhouse.scratch import materialize

WINDOW_LINES = 3

# `hashes` has one entry per non-blank line.
_HASHED_SCHEMA = "doc_id bigint, doc_key bigint, hashes array<bigint>"
# `around` holds the line hashes of all windows that selected the fingerprint; `start` indexes the first of those lines.
_POSITIONS_SCHEMA = "doc_id bigint, doc_key bigint, fingerprint bigint, start bigint, around array<bigint>"
_TRIMMED_SCHEMA = (
    "text string, n_removed bigint, runs array<struct<start: bigint, end: bigint>>"
)


def remove_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove every run of at least `min_lines` lines that also starts earlier in the corpus (by default, all repeats).

    "Earlier" means in a previous document or higher up in the same one, based on the input. Lines are split on line
    feeds and compared without surrounding whitespace. Blank lines are ignored, and removed only from inside a run.
    All rows are returned, with `text` deduplicated, `n_removed_lines` and `removed_runs` (half-open, zero-based line
    ranges). These overwrite existing columns of the same names.

    Null and empty texts are unchanged. Rows with the same id and text count as one document and are not
    deduplicated against each other; null ids sort last. The cost per text is linear in its length.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    prepare_workers(docs.sparkSession)
    window_size = WINDOW_LINES if min_lines == 1 else min_lines
    hashed = materialize(keyed_texts(docs).mapInArrow(_hash_lines, _HASHED_SCHEMA))
    positions = materialize(
        hashed.mapInArrow(
            partial(_winnow_fingerprints, width=window_size), _POSITIONS_SCHEMA
        )
    )
    duplicates = _find_duplicate_windows(
        _filter_shared_fingerprints(positions), window_size
    )
    if min_lines == 1:
        duplicates = _with_short_runs(duplicates, hashed, window_size)
    by_document = duplicates.groupBy("place.doc_id", "place.doc_key").agg(
        F.collect_set("place.start").alias("starts")
    )
    matches, match_count = materialize_and_count(by_document, "sum(size(starts))")

    matches_col = temp_column_name()
    starts = F.col(matches_col)["starts"]
    remove_lines_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_remove_matched_lines, width=min_lines),
        _TRIMMED_SCHEMA,
    )
    return with_derived(
        join_document_results(docs, matches, matches_col, match_count),
        remove_lines_udf(F.when(starts.isNotNull(), F.col("text")), starts),
        lambda result: {
            "text": F.when(starts.isNotNull(), result["text"]).otherwise(F.col("text")),
            "n_removed_lines": result["n_removed"],
            "removed_runs": result["runs"],
        },
    ).drop(matches_col)


def _filter_shared_fingerprints(positions: DataFrame) -> DataFrame:
    shared = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    return adaptive_skew_join(positions, shared, ["fingerprint"], "left_semi")


def _find_duplicate_windows(positions: DataFrame, width: int) -> DataFrame:
    """Return the `place` of each window of `width` lines around a fingerprint that duplicates an earlier window.

    Each position expands to all windows that selected its fingerprint. Matching windows overlap
    each other and those of the next fingerprint, so together they cover the whole repeated run.
    """
    shifts = F.explode(F.sequence(F.lit(0), F.size("around") - width))
    windows = (
        positions.withColumn("shift", shifts)
        .withColumn("start", F.col("start") + F.col("shift"))
        .select(
            F.slice("around", F.col("shift") + 1, width).alias("lines"),
            corpus_order("start").alias("place"),
        )
    )
    return repeats(materialize(windows), ["lines"], position="place", first="source")


def _with_short_runs(
    duplicate_windows: DataFrame, hashed: DataFrame, width: int
) -> DataFrame:
    """Return the `place` of every line in `duplicate_windows` (`width` lines each) and of every other duplicate line.

    A duplicate window never holds a line's first occurrence, so the other lines need only be compared with each other.
    """
    position = corpus_order("start").alias("place")
    line_indices = F.explode(F.sequence("start", F.col("start") + width - 1))
    in_long_runs = materialize(
        duplicate_windows.select("place.*")
        .withColumn("start", line_indices)
        .select(position)
    )
    lines = (
        hashed.select(
            "doc_id", "doc_key", F.posexplode("hashes").alias("start", "line")
        )
        .withColumn("start", F.col("start").cast("long"))
        .select("line", position)
    )
    remaining_lines = materialize(
        adaptive_skew_join(lines, in_long_runs, ["place"], "left_anti")
    )
    return in_long_runs.union(
        repeats(remaining_lines, ["line"], position="place", first="source").select(
            "place"
        )
    )


class _LineBatch:
    """The lines of a batch of texts. `filled` indexes the non-blank lines in `all`; both have per-text offsets."""

    def __init__(self, texts: pa.Array):
        split = pc.split_pattern(texts.fill_null(""), "\n")
        self.all = split.flatten()
        self.bounds = arrays.lengths_to_offsets(arrays.list_lengths(split))
        self.trimmed = pc.ascii_trim_whitespace(self.all)
        self.filled = np.flatnonzero(pc.binary_length(self.trimmed).to_numpy())
        self.filled_bounds = np.searchsorted(self.filled, self.bounds)


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = _line_hashes(batch["text"])
        release_memory()
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "doc_key": batch["doc_key"], "hashes": hashes}
        )


def _line_hashes(texts: pa.Array) -> pa.ListArray:
    lines = _LineBatch(texts)
    hashes = arrays.hash_byte_strings(lines.trimmed.cast(pa.binary()))[
        lines.filled
    ].view(np.int64)
    return arrays.make_list_array(hashes, np.diff(lines.filled_bounds))


def _winnow_fingerprints(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch["hashes"].flatten().to_numpy()
        line_counts = arrays.list_lengths(batch["hashes"])
        offsets = arrays.lengths_to_offsets(line_counts)
        window_counts = np.maximum(line_counts - width + 1, 0)
        window_starts = arrays.ranges(offsets[:-1], window_counts)
        min_indices = arrays.sliding_argmin(hashes, width)[window_starts]
        run_starts, run_lengths = arrays.find_runs(min_indices)
        doc_indices = arrays.parent_indices(window_counts)[run_starts]
        starts = window_starts[run_starts]
        sizes = run_lengths + width - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "doc_key": batch["doc_key"].take(doc_indices),
                "fingerprint": hashes[min_indices[run_starts]],
                "start": starts - offsets[doc_indices],
                "around": arrays.make_list_array(
                    hashes[arrays.ranges(starts, sizes)], sizes
                ),
            }
        )


def _remove_matched_lines(
    texts: pa.Array, matches: pa.ListArray, width: int
) -> pa.Array:
    lines = _LineBatch(texts)
    doc_indices = arrays.parent_indices(arrays.list_lengths(matches))
    starts = matches.flatten().to_numpy() + lines.filled_bounds[doc_indices]
    starts, ends, doc_indices = arrays.merge_spans(starts, starts + width, doc_indices)
    starts = lines.filled[starts]
    ends = lines.filled[ends - 1] + 1

    keep_mask = np.ones(len(lines.all), bool)
    keep_mask[arrays.ranges(starts, ends - starts)] = False
    removed_counts = np.bincount(doc_indices, ends - starts, len(texts)).astype(
        np.int64
    )
    runs = arrays.make_struct_array(
        start=starts - lines.bounds[doc_indices], end=ends - lines.bounds[doc_indices]
    )
    return arrays.make_struct_array(
        text=pc.binary_join(
            arrays.make_list_array(
                lines.all.filter(keep_mask), np.diff(lines.bounds) - removed_counts
            ),
            "\n",
        ),
        n_removed=removed_counts,
        runs=arrays.make_list_array(
            runs, np.bincount(doc_indices, minlength=len(texts))
        ),
    )
