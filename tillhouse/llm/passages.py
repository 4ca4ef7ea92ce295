"""Find candidate passages that may contain a duplicate word window, labelled so that equal windows group together.

Streaming every document through automata of the whole corpus would take quadratic time. Anchors avoid that without
losing matches. A window's *anchor*, the minimum hash of its short n-grams, depends only on its words. A window can
therefore repeat only if its anchor occurs twice, and any label derived from the anchor groups all copies of the
window. Labels identify one location where the anchor occurs, which keeps copied text contiguous.

Documents are processed in blocks of a few megabytes, and each block emits one record per distinct anchor.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.workers import BATCH_BYTES, prepare_workers

SCHEMA = "label bigint, doc_id bigint, doc_key bigint, offset bigint, words bigint, passage binary"

# To bound the reference text per label, the more frequent an anchor is, the less text shares its label:
# a long span up to FEW_USES occurrences, and a short one up to MANY_USES. Above that the anchor is its own label,
# unless it also has more than MANY_USES distinct contexts (surrounding words); then each window is its own label.
FEW_USES, MANY_USES = 64, 4096
_LONG_STRETCH_WORDS = 2048
_SHORT_STRETCH_WORDS = 64
_BY_WINDOW = 0

# Passages are streamed in lockstep, so cap their length to avoid stragglers.
_WINDOWS_PER_PASSAGE = 256

# A block reports one context per anchor and counts the rest, which is enough to bound the corpus-wide distinct count.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("anchor", np.uint64),
        ("place", np.uint64),
        ("uses", np.uint16),
        ("context", np.uint16),
        ("others", np.uint16),
    ]
)
_LABEL_DTYPE = np.dtype([("anchor", np.uint64), ("label", np.uint64)])
_SIGHTINGS = "bucket bigint, records binary, sender bigint"
_LABELS = "receiver bigint, records binary"


def find_candidate_passages(
    texts: DataFrame, width: int, many_uses: int = MANY_USES
) -> DataFrame:
    """Split `keyed_texts` into `SCHEMA` rows, each with `words` words from `offset` on, joined by single spaces.

    Each occurrence of a repeated window of `width` words lies in exactly one passage, and all have the same `label`.
    """
    spark = texts.sparkSession
    prepare_workers(spark)
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block_count = max(
        math.ceil(total_bytes / BATCH_BYTES), spark.sparkContext.defaultParallelism
    )
    partitioned = texts.withColumn(
        "block", F.pmod("doc_key", F.lit(block_count))
    ).repartition("block")
    # All rows of a document land in the same block, so deduplicate them to keep the block from growing.
    blocks = partitioned.dropDuplicates(["block", "doc_key", "doc_id"]).groupBy("block")
    occurrences = blocks.applyInArrow(
        lambda block: _emit_anchor_occurrences(block, width, block_count), _SIGHTINGS
    )
    labels = occurrences.groupBy("bucket").applyInArrow(
        lambda bucket: _label_anchors(bucket, many_uses), _LABELS
    )
    return blocks.cogroup(labels.groupBy("receiver")).applyInArrow(
        lambda block, block_labels: _split_passages(block, block_labels, width), SCHEMA
    )


class _Windows:
    """A block's word windows: their word offsets (`starts`), their `anchors`, and the anchors' offsets (`chosen`)."""

    def __init__(self, block: pa.Table, width: int):
        self.words = arrays.WordBatch(block["text"])
        self.word_hashes = self.words.hashes()
        self.starts = self.words.window_starts(width)
        ngram_size = max(2 * width // 5, 1)
        self._phrases = arrays.rolling_hashes(self.word_hashes, ngram_size)
        self._per_window = width - ngram_size + 1
        self.chosen = arrays.sliding_argmin(self._phrases, self._per_window)[
            self.starts
        ]
        self.anchors = self._phrases[self.chosen]

    def uses(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first window that selected each anchor occurrence, and a 16-bit context hash of all that did."""
        first_windows, counts = arrays.find_runs(self.chosen)
        prefix_sums = np.cumulative_sum(self._phrases, include_initial=True)
        starts = self.starts[first_windows]
        return first_windows, (
            prefix_sums[starts + counts + self._per_window - 1] - prefix_sums[starts]
        ).astype(np.uint16)


def _pack_by_receiver(
    records: np.ndarray, receivers: np.ndarray, key_col: str
) -> pa.Table:
    """Pack records into one row per receiver. One row per record would take twice the space."""
    order = np.argsort(receivers)
    starts, counts = arrays.find_runs(receivers[order])
    packed = arrays.pack_binary(records[order], counts).cast(pa.binary())
    return pa.table(
        {key_col: receivers[order[starts]].astype(np.int64), "records": packed}
    )


def _count_distinct_contexts(anchors: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Count the distinct contexts per anchor. Inputs must be sorted by anchor, then context."""
    starts, _ = arrays.find_runs(anchors, contexts)
    return arrays.find_runs(anchors[starts])[1]


def _emit_anchor_occurrences(
    block: pa.Table, width: int, bucket_count: int
) -> pa.Table:
    windows = _Windows(block, width)
    first_windows, contexts = windows.uses()
    order = np.lexsort((contexts, windows.anchors[first_windows]))
    anchors = windows.anchors[first_windows[order]]
    word_indices = windows.chosen[first_windows[order]]
    contexts = contexts[order]
    doc_indices = windows.words.text_of[word_indices]
    doc_offsets = block["doc_key"].to_numpy() * _LONG_STRETCH_WORDS
    positions = (
        doc_offsets[doc_indices] + word_indices - windows.words.bounds[doc_indices]
    ).view(np.uint64)

    starts, frequencies = arrays.find_runs(anchors)
    occurrences = np.empty(len(starts), _OCCURRENCE_DTYPE)
    occurrences["anchor"] = anchors[starts]
    occurrences["place"] = np.minimum.reduceat(positions, starts)
    occurrences["uses"] = np.minimum(frequencies, np.iinfo(np.uint16).max)
    occurrences["context"] = contexts[starts]
    occurrences["others"] = _count_distinct_contexts(anchors, contexts) - 1
    bucketed = _pack_by_receiver(
        occurrences, occurrences["anchor"] % bucket_count, "bucket"
    )
    return bucketed.append_column("sender", pa.repeat(block["block"][0], len(bucketed)))


def _label_anchors(bucket: pa.Table, many_uses: int) -> pa.Table:
    occurrences, counts = arrays.unpack_binary(bucket["records"], _OCCURRENCE_DTYPE)
    order = np.lexsort((occurrences["context"], occurrences["anchor"]))
    occurrences, senders = (
        occurrences[order],
        np.repeat(bucket["sender"].to_numpy(), counts)[order],
    )
    anchors = occurrences["anchor"]
    starts, block_counts = arrays.find_runs(anchors)
    frequencies, extra_contexts = (
        np.add.reduceat(occurrences[field], starts, dtype=np.int64)
        for field in ("uses", "others")
    )
    context_counts = (
        _count_distinct_contexts(anchors, occurrences["context"]) + extra_contexts
    )
    positions = np.minimum.reduceat(occurrences["place"], starts)
    span_ids = np.where(
        frequencies <= FEW_USES,
        positions // _LONG_STRETCH_WORDS,
        positions // _SHORT_STRETCH_WORDS,
    )
    anchor_labels = np.where(
        frequencies <= many_uses, arrays.mix64(span_ids), anchors[starts]
    )

    is_repeated = np.repeat(frequencies > 1, block_counts)
    labels = np.empty(is_repeated.sum(), _LABEL_DTYPE)
    labels["anchor"] = anchors[is_repeated]
    labels["label"] = np.repeat(
        np.where(context_counts <= many_uses, anchor_labels, _BY_WINDOW), block_counts
    )[is_repeated]
    return _pack_by_receiver(labels, senders[is_repeated], "receiver")


def _split_passages(block: pa.Table, block_labels: pa.Table, width: int) -> pa.Table:
    windows = _Windows(block, width)
    lookup, _ = arrays.unpack_binary(block_labels["records"], _LABEL_DTYPE)
    lookup_indices = arrays.index_in(
        pa.array(windows.anchors), pa.array(lookup["anchor"].copy())
    )
    starts = windows.starts[lookup_indices >= 0]
    labels = lookup["label"][lookup_indices[lookup_indices >= 0]]
    if (needs_window_label := labels == _BY_WINDOW).any():
        labels[needs_window_label] = arrays.rolling_hashes(windows.word_hashes, width)[
            starts[needs_window_label]
        ]

    doc_indices = windows.words.text_of[starts]
    _, lengths = arrays.find_runs(labels, doc_indices, starts - np.arange(len(starts)))
    chunk_ids = arrays.ranges(np.zeros_like(lengths), lengths) // _WINDOWS_PER_PASSAGE
    first_windows, lengths = arrays.find_runs(arrays.parent_indices(lengths), chunk_ids)
    starts = starts[first_windows]
    doc_indices = doc_indices[first_windows]
    sizes = lengths + width - 1
    return pa.table(
        {
            "label": labels[first_windows].view(np.int64),
            "doc_id": block["doc_id"].take(doc_indices),
            "doc_key": block["doc_key"].take(doc_indices),
            "offset": starts - windows.words.bounds[doc_indices],
            "words": sizes,
            "passage": pa.array(windows.words.phrases(starts, sizes), pa.binary()),
        }
    )
