"""Substring deduplication with suffix automata.

The reference holds the first occurrence of each candidate duplicate passage (see `passages`). It is split into shards
of bounded size, each indexed by a word-level suffix automaton. The documents' passages are streamed
through their shard's automaton to compute matching statistics, and the maximal spans of sufficiently long matches
with an earlier occurrence are removed. Hashes only select candidates; matching compares the actual words.

Automata are broadcast when the word count is within the broadcast threshold. Above it, they would not all fit on one
executor, so each shard is sent only to the tasks that process its passages.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    corpus_order,
    keyed_texts,
    join_lookup,
    temp_column_name,
    materialize_and_count,
    with_derived,
    join_document_results,
)
from tillhouse.llm.passages import MANY_USES, find_candidate_passages
from tillhouse.llm.suffix_automaton import SuffixAutomaton
from tillhouse.llm.workers import make_arrow_udf

# An automaton needs about 400 bytes per word during construction, and a tenth of that once built.
SHARD_WORDS = 200_000
BROADCAST_WORDS = 2_000_000

# A task processes up to this many shards' worth of words. Skewed shards are salted across multiple lanes.
_SHARDS_PER_LANE = 4

_MATCHES_SCHEMA = "doc_id bigint, doc_key bigint, start bigint, end bigint"
_TRIMMED_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 20,
    *,
    shard_words: int = SHARD_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
    many_uses: int = MANY_USES,
) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that also occurs earlier in the corpus.

    An earlier occurrence starts in a previous input document or at a lower offset in the same one. All rows are kept,
    with deduplicated `text`, `n_words` (before removal), `n_removed` and `removed_spans` (half-open, 0-based word
    offsets). Existing columns with these names are overwritten. A removed word's trailing whitespace is also removed.

    Null texts stay null and, like empty texts, have no words. Rows with the same id and text count as one document and
    are not deduplicated against each other; null ids sort last. Keyword-only parameters tune the plan, not the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    passages, total_words = materialize_and_count(
        find_candidate_passages(keyed_texts(docs), min_words, many_uses), "sum(words)"
    )
    n_shards = max(math.ceil(total_words / shard_words), 1)
    passages = passages.withColumn("shard", F.pmod("label", F.lit(n_shards))).drop(
        "label"
    )
    first_occurrences = passages.groupBy("shard", "passage").agg(
        F.min(corpus_order("offset")).alias("first")
    )
    reference = first_occurrences.select(
        "shard", "passage", "first.doc_id", "first.doc_key", "first.offset"
    )
    if total_words <= broadcast_words:
        matches = _match_by_broadcast(passages, reference, min_words)
    else:
        matches = _match_in_lanes(
            passages, reference, min_words, _SHARDS_PER_LANE * shard_words
        )

    spans_by_doc = matches.groupBy("doc_id", "doc_key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    duplicate_spans, n_spans = materialize_and_count(spans_by_doc, "sum(size(spans))")
    temp_col = temp_column_name()
    trimmed = make_arrow_udf(docs.sparkSession, _remove_spans, _TRIMMED_SCHEMA)(
        "text", f"{temp_col}.spans"
    )
    return with_derived(
        join_document_results(docs, duplicate_spans, temp_col, n_spans),
        trimmed,
        lambda result: {
            "text": F.coalesce(result["text"], F.col("text")),
            **{
                field: result[field]
                for field in ("n_words", "n_removed", "removed_spans")
            },
        },
    ).drop(temp_col)


class ReferenceShard:
    """A suffix automaton over passages concatenated in corpus order, with each passage's source document and offset."""

    _UNKNOWN, _SEPARATOR, _FIRST_WORD = range(3)

    def __init__(self, reference: pa.Table, width: int):
        reference = reference.sort_by(
            [(name, "ascending") for name in ("doc_id", "doc_key", "offset")]
        )
        words = arrays.WordBatch(reference["passage"])
        self._vocabulary, word_ids = arrays.distinct(words.strings())
        self._automaton = SuffixAutomaton(
            np.insert(word_ids + self._FIRST_WORD, words.bounds[1:], self._SEPARATOR)
        )
        self._first_starts = self._automaton.first_ends(width) - (width - 1)
        self._bounds = arrays.lengths_to_offsets(words.counts + 1)
        self._doc_keys = reference["doc_key"].to_numpy()
        self._offsets = reference["offset"].to_numpy()
        self._width = width

    def repeated_spans(self, passages: pa.Table) -> pa.Table:
        """Return the maximal spans of `passages` in which every window duplicates an earlier occurrence."""
        words = arrays.WordBatch(passages["passage"])
        word_ids = arrays.index_in(words.strings(), self._vocabulary)
        symbols = np.where(word_ids < 0, self._UNKNOWN, word_ids + self._FIRST_WORD)
        lengths, states = self._automaton.matching_statistics(symbols, words.bounds)

        ends = np.flatnonzero(lengths >= self._width)
        starts, passage_idx = ends - (self._width - 1), words.text_of[ends]
        offset_deltas = passages["offset"].to_numpy() - words.bounds[:-1]
        first_starts = self._first_starts[states[ends]]
        source_idx = np.searchsorted(self._bounds, first_starts, side="right") - 1
        same_document = (
            self._doc_keys[source_idx] == passages["doc_key"].to_numpy()[passage_idx]
        )
        same_offset = (
            self._offsets[source_idx] + first_starts - self._bounds[source_idx]
            == starts + offset_deltas[passage_idx]
        )
        is_duplicate = ~(same_document & same_offset)

        starts, ends, passage_idx = arrays.merge_spans(
            starts[is_duplicate], ends[is_duplicate] + 1, passage_idx[is_duplicate]
        )
        doc_columns = {
            name: passages[name].take(passage_idx) for name in ("doc_id", "doc_key")
        }
        return pa.table(
            {
                **doc_columns,
                "start": starts + offset_deltas[passage_idx],
                "end": ends + offset_deltas[passage_idx],
            }
        )


def _match_by_broadcast(
    passages: DataFrame, reference: DataFrame, width: int
) -> DataFrame:
    def build_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "automaton": [pickle.dumps(ReferenceShard(shard, width))],
            }
        )

    serialized_shards = (
        reference.groupBy("shard")
        .applyInArrow(build_shard, "shard bigint, automaton binary")
        .collect()
    )
    broadcast_shards = passages.sparkSession.sparkContext.broadcast(
        {shard_id: pickle.loads(payload) for shard_id, payload in serialized_shards}
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id in pc.unique(batch["shard"]):
                shard_passages = pa.table(
                    batch.filter(pc.equal(batch["shard"], shard_id))
                )
                yield from broadcast_shards.value[shard_id.as_py()].repeated_spans(
                    shard_passages
                ).to_batches()

    return passages.mapInArrow(match_batches, _MATCHES_SCHEMA)


def _match_in_lanes(
    passages: DataFrame, reference: DataFrame, width: int, lane_words: int
) -> DataFrame:
    lane_counts = passages.groupBy("shard").agg(
        F.ceil(F.sum("words") / lane_words).alias("lanes")
    )
    skewed_shards, n_skewed = materialize_and_count(lane_counts.filter("lanes > 1"))
    n_lanes = F.coalesce("lanes", F.lit(1))

    def group_by_salted_shard(df: DataFrame, salt: Column) -> GroupedData:
        salted = (
            join_lookup(df, skewed_shards, ["shard"], n_skewed)
            .withColumn("lane", salt)
            .drop("lanes", "words")
        )
        # Both sides share the same lineage, so re-alias the columns to avoid ambiguous references in the cogroup.
        return salted.toDF(*salted.columns).groupBy("shard", "lane")

    def match_lane(shard: pa.Table, lane_passages: pa.Table) -> pa.Table:
        return ReferenceShard(shard, width).repeated_spans(lane_passages)

    replicated_reference = group_by_salted_shard(
        reference, F.explode(F.sequence(F.lit(0), n_lanes - 1))
    )
    salted_passages = group_by_salted_shard(
        passages, F.pmod(F.xxhash64("doc_key", "offset"), n_lanes)
    )
    return replicated_reference.cogroup(salted_passages).applyInArrow(
        match_lane, _MATCHES_SCHEMA
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Remove the word spans from each text. Unchanged texts are returned as null, since the JVM has the originals."""
    words = arrays.WordBatch(texts)
    text_idx = arrays.parent_indices(arrays.list_lengths(spans))
    starts, ends = (
        field.to_numpy() + words.bounds[text_idx] for field in spans.flatten().flatten()
    )
    starts, ends, text_idx = arrays.merge_spans(starts, ends, text_idx)

    text_ends = words.text_bounds[1:] - 1
    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(np.append(words.starts, len(words.data))[ends], text_ends[text_idx])
        - byte_starts
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[arrays.ranges(byte_starts, byte_lengths)] = keep_mask[text_ends] = False

    def sum_by_text(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_idx, values, len(texts)).astype(np.int64)

    trimmed_texts = arrays.pack_binary(
        words.data[keep_mask],
        np.diff(words.text_bounds) - 1 - sum_by_text(byte_lengths),
    ).cast(pa.string())
    removed_spans = arrays.make_struct_array(
        start=starts - words.bounds[text_idx], end=ends - words.bounds[text_idx]
    )
    return arrays.make_struct_array(
        text=pc.if_else(spans.is_valid(), trimmed_texts, None),
        n_words=words.counts,
        n_removed=sum_by_text(ends - starts),
        removed_spans=arrays.make_list_array(removed_spans, sum_by_text(None)),
    )
