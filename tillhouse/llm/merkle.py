"""Document fingerprints: a Merkle tree of paragraphs, sections and a root.

Paragraphs are delimited by line feeds. Sections use content-defined chunking: one ends at a blank paragraph, and
also after about one paragraph in eight, selected by digest. Because boundaries do not depend on position,
an insertion changes only its own section. Equal roots mean equal texts, and a diff descends
only into sections that differ. Trees can be stored and compared later without the original texts.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import temp_column_name
from tillhouse.llm.workers import make_arrow_udf
from tillhouse.operators.joins import adaptive_skew_join

PARAGRAPHS_PER_SECTION = 8

# Section size is in paragraphs; paragraph size is in code points, plus one for the terminator.
_NODES_SCHEMA = "array<struct<digest: bigint, size: int>>"
TREE_SCHEMA = (
    f"struct<root: string, sections: {_NODES_SCHEMA}, paragraphs: {_NODES_SCHEMA}>"
)
DIFF_SCHEMA = (
    "struct<likeness: double, edits: array<struct<start: bigint, end: bigint>>>"
)

# Domain separation: each level has its own hash prefix, so a leaf cannot be mistaken for an internal node.
_PARAGRAPH = b"\x00"
_SECTION = b"\x01"
_ROOT = b"\x02"


def with_merkle_tree(
    df: DataFrame, text_col: str = "text", output_col: str = "tree"
) -> DataFrame:
    """Add the Merkle tree (`TREE_SCHEMA`) of each full text as `output_col`, replacing any column of that name.

    Null text is treated as empty, i.e. one blank paragraph. `root` is a hex SHA-256 digest; lower nodes are
    truncated to 64 bits. Rows are processed independently, so ids and duplicates have no effect.
    """
    return df.withColumn(
        output_col, make_arrow_udf(df.sparkSession, _build_trees, TREE_SCHEMA)(text_col)
    )


def with_tree_diff(
    df: DataFrame, left_col: str, right_col: str, output_col: str = "difference"
) -> DataFrame:
    """Add the diff (`DIFF_SCHEMA`) between two tree columns as `output_col`.

    `likeness` is the fraction of both texts covered by shared paragraphs, from 0 to 1.
    `edits` are the half-open code point spans of the paragraphs in the left text that are missing from the right.
    A moved paragraph is not an edit, and a repeated one is matched as many times as it occurs in both texts.
    """
    return df.withColumn(
        output_col,
        make_arrow_udf(df.sparkSession, _diff_trees, DIFF_SCHEMA)(left_col, right_col),
    )


def find_changed_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return `doc_id`, `likeness` and `edits` (in the newer text) for ids whose `tree` differs between two snapshots.

    Ids that are null or in only one snapshot are excluded. If an id has several trees, the lowest root is used.
    """
    diff_col = temp_column_name()
    old, new = (
        snapshot.groupBy("doc_id").agg(F.min_by("tree", "tree.root").alias(side))
        for snapshot, side in ((before, "old"), (after, "new"))
    )
    changed = adaptive_skew_join(old, new, ["doc_id"]).filter("old.root != new.root")
    return with_tree_diff(changed, "new", "old", diff_col).select(
        "doc_id", f"{diff_col}.*"
    )


def _build_tree(text: str) -> dict:
    paragraphs, sections = [], []
    root_hash = sha256(_ROOT)
    section_hash = sha256(_SECTION)
    section_size = 0
    parts = text.split("\n")
    for number, paragraph in enumerate(parts, 1):
        digest = sha256(_PARAGRAPH + paragraph.encode()).digest()
        paragraphs.append((_truncate_digest(digest), len(paragraph) + 1))
        section_hash.update(digest)
        section_size += 1
        if (
            digest[-1] % PARAGRAPHS_PER_SECTION == 0
            or not paragraph.strip()
            or number == len(parts)
        ):
            digest = section_hash.digest()
            sections.append((_truncate_digest(digest), section_size))
            root_hash.update(digest)
            section_hash, section_size = sha256(_SECTION), 0
    return {
        "root": root_hash.hexdigest(),
        "sections": sections,
        "paragraphs": paragraphs,
    }


def _truncate_digest(digest: bytes) -> int:
    return int.from_bytes(digest[:8], signed=True)


def _build_trees(texts: pa.Array) -> pa.Array:
    nodes_type = pa.list_(pa.struct({"digest": pa.int64(), "size": pa.int32()}))
    tree_type = pa.struct(
        {"root": pa.string(), "sections": nodes_type, "paragraphs": nodes_type}
    )
    return pa.array([_build_tree(text or "") for text in texts.to_pylist()], tree_type)


class _TreeLevel:
    """The nodes on one level of a batch of trees."""

    def __init__(self, trees: pa.StructArray, level: str):
        nodes = trees.field(level)
        self.counts = arrays.list_lengths(nodes)
        self.rows = arrays.parent_indices(self.counts)
        digests, self.sizes = (field.to_numpy() for field in nodes.flatten().flatten())
        self._keys = digests.view(np.uint64) ^ arrays.mix64(self.rows.astype(np.uint64))
        self.open = np.arange(len(self.rows))

    def numbered_keys(self) -> np.ndarray:
        """Return a key for each unmatched (`open`) node, combining its row, digest and occurrence number."""
        keys = self._keys[self.open]
        order = np.argsort(keys, kind="stable")
        _, run_lengths = arrays.find_runs(keys[order])
        keys[order] += arrays.ranges(np.zeros_like(run_lengths), run_lengths).astype(
            np.uint64
        )
        return keys

    def size_by_row(self, nodes: np.ndarray | slice) -> np.ndarray:
        return np.bincount(self.rows[nodes], self.sizes[nodes], len(self.counts))


def _prune_matching_nodes(left: _TreeLevel, right: _TreeLevel) -> None:
    left_keys = left.numbered_keys()
    right_keys = right.numbered_keys()
    left.open = left.open[~np.isin(left_keys, right_keys)]
    right.open = right.open[~np.isin(right_keys, left_keys)]


def _diff_trees(*trees: pa.StructArray) -> pa.Array:
    sections = [_TreeLevel(side, "sections") for side in trees]
    _prune_matching_nodes(*sections)
    left, right = paragraphs = [_TreeLevel(side, "paragraphs") for side in trees]
    for parent, child in zip(sections, paragraphs):
        child.open = arrays.ranges(
            arrays.lengths_to_offsets(parent.sizes)[parent.open],
            parent.sizes[parent.open],
        )
    _prune_matching_nodes(left, right)

    changed_sizes = sum(side.size_by_row(side.open) for side in paragraphs)
    total_sizes = sum(side.size_by_row(slice(None)) for side in paragraphs)
    offsets = arrays.lengths_to_offsets(left.sizes)
    starts, ends, rows = arrays.merge_spans(
        offsets[left.open], offsets[left.open + 1], left.rows[left.open]
    )
    doc_offsets = offsets[arrays.lengths_to_offsets(left.counts)[rows]]
    edits = arrays.make_struct_array(
        start=starts - doc_offsets, end=ends - doc_offsets - 1
    )
    return arrays.make_struct_array(
        likeness=1 - changed_sizes / np.maximum(total_sizes, 1),
        edits=arrays.make_list_array(
            edits, np.bincount(rows, minlength=len(total_sizes))
        ),
    )
