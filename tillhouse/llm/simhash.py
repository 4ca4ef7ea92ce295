"""Near-duplicate detection using SimHash (Charikar, 2002), with an exact, tiled comparison of the fingerprints.

Distinct fingerprints are grouped by popcount into tiles of bounded size. Pairwise Hamming distances between two tiles
are computed with XOR and bit counts, unless their popcounts differ by more than the radius. Each task emits a
spanning forest of the edges it finds, so a large cluster of near duplicates never produces one row per pair.

Popcount pruning alone skips fewer than half of all tile pairs. To keep the work proportional to the corpus size, tiles
are also restricted to cells: buckets of fingerprints that agree on the bits of a mask. Several masks are used, chosen
so that any two fingerprints within the radius share a cell under at least one. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    corpus_order,
    keyed_texts,
    join_lookup,
    temp_column_name,
    materialize_and_count,
    join_document_results,
)
from tillhouse.llm.workers import make_arrow_udf, in_slices, prepare_workers
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import adaptive_skew_join
from tillhouse.scratch import materialize, materialize_and_measure

SHINGLE_WORDS, RADIUS, HASH_SEED = 4, 4, 42

# Comparing two full tiles allocates an 8 MB matrix.
TILE_ROWS = 1024
CELL_ROWS = 8 * TILE_ROWS

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return `doc_id`, `doc_key`, the 64-bit `fingerprint`, `component_id` and `is_first` for each row.

    Shingles are ASCII-lowercased n-grams of `shingle_words` words; a shorter text forms a single shingle.
    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes, so ties give 0
    and a null or empty text has fingerprint 0. Fingerprints within Hamming distance `radius` are connected.

    `component_id` is the smallest id in the connected component, and is null only if all its ids are null.
    `is_first` flags a component's earliest document, including its duplicate rows. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 <= radius < 32:
        raise ValueError("shingle_words must be at least 1, and radius from 0 to 31")
    simhash_udf = make_arrow_udf(
        docs.sparkSession, partial(fingerprints, shingle_words=shingle_words), "bigint"
    )
    fingerprinted = materialize(
        keyed_texts(docs).select(
            "doc_id", "doc_key", simhash_udf("text").alias("fingerprint")
        )
    )
    distinct_fingerprints, count = materialize_and_count(
        fingerprinted.groupBy("fingerprint").agg(F.min(corpus_order()).alias("first"))
    )

    roots = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, count, radius), "low", "high"
    )
    with_root = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_root = materialize(
        with_root.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    first_docs = adaptive_skew_join(
        with_root.drop("first"),
        with_root.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    return adaptive_skew_join(fingerprinted, first_docs, ["fingerprint"]).select(
        "doc_id",
        "doc_key",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (corpus_order() == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep one row, with all columns, for the earliest document in each group from `find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    row_counts = groups.groupBy("doc_id", "doc_key", "is_first").count()
    duplicates, metrics = materialize_and_measure(
        row_counts.filter("NOT is_first OR count > 1"),
        size="count(*)",
        repeated="bool_or(is_first)",
    )
    temp_col = temp_column_name()
    flagged = join_document_results(docs, duplicates, temp_col, metrics["size"])
    deduplicated = flagged.filter(F.isnull(temp_col))
    if metrics["repeated"]:
        deduplicated = deduplicated.union(
            flagged.filter(F.col(temp_col)["is_first"]).dropDuplicates([temp_col])
        )
    return deduplicated.drop(temp_col)


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash of each text as a signed 64-bit integer."""
    return in_slices(partial(_fingerprint_slice, shingle_words=shingle_words), texts)


def _fingerprint_slice(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = arrays.WordBatch(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_idx = arrays.parent_indices(shingle_counts)
    shingles = words.phrases(
        arrays.ranges(words.bounds[:-1], shingle_counts), widths[text_idx]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )

    # Building a histogram per byte takes one eighth of the steps needed to count each bit separately.
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256)
        for byte in hash_bytes
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame,
    count: int,
    radius: int,
    *,
    tile_rows: int = TILE_ROWS,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return (`low`, `high`) edges over `count` fingerprints, giving the same components as all pairs within `radius`."""
    prepare_workers(distinct_fingerprints.sparkSession)
    fingerprint = F.col("fingerprint")
    cells = F.array(
        *(
            fingerprint.bitwiseAND(mask)
            for mask in build_cell_masks(count // cell_rows, radius)
        )
    )
    popcount = F.bit_count(fingerprint).alias("ones")
    bucketed = distinct_fingerprints.select(
        fingerprint, F.posexplode(cells).alias("division", "cell"), popcount
    )

    group_keys = ["division", "cell", "ones"]
    tile_counts = bucketed.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / tile_rows).alias("parts")
    )
    oversized_groups, n_oversized = materialize_and_count(
        tile_counts.filter("parts > 1")
    )
    n_tiles = F.coalesce("parts", F.lit(1))
    tiles = materialize(
        join_lookup(bucketed, oversized_groups, group_keys, n_oversized)
        .groupBy(*group_keys, F.pmod(F.xxhash64(fingerprint), n_tiles).alias("part"))
        .agg(F.collect_list(fingerprint).alias("tile"))
    )

    # Pair each tile only with tiles in the same cell whose popcount is equal or up to `radius` higher.
    probe_tiles = tiles.withColumnsRenamed(
        {"ones": "own_ones", "part": "own_part", "tile": "visitor"}
    )
    probe_tiles = probe_tiles.withColumn(
        "ones", F.explode(F.sequence("own_ones", F.col("own_ones") + radius))
    )
    probes = join_lookup(
        probe_tiles, oversized_groups, group_keys, n_oversized
    ).withColumn("part", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
    tile_pairs = probes.filter("ones > own_ones OR part >= own_part").join(
        tiles.hint("merge"), [*group_keys, "part"]
    )
    return tile_pairs.select("visitor", "tile").mapInArrow(
        partial(_compare_tiles, radius=radius), "low bigint, high bigint"
    )


def build_cell_masks(n_cells: int, radius: int) -> list[int]:
    """Build bit masks that each give about `n_cells` cells. Flipping any `radius` bits leaves some mask unaffected."""
    n_mask_bits = n_cells.bit_length()
    if 2**n_mask_bits <= radius + 1:
        return [0]
    blocks_per_mask = next(
        (count for count in (1, 2, 3) if 63 // (radius + count) * count >= n_mask_bits),
        4,
    )
    blocks = [
        range(first_bit, 63, radius + blocks_per_mask)
        for first_bit in range(radius + blocks_per_mask)
    ]
    return [
        sum(1 << bit for bit in sorted(chain(*mask_blocks))[:n_mask_bits])
        for mask_blocks in combinations(blocks, blocks_per_mask)
    ]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.uint64)]
        for pair in zip(batch["visitor"], batch["tile"]):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
            match_idx = np.flatnonzero(
                np.bitwise_count(left[:, None] ^ right) <= radius
            )
            if len(match_idx):
                edges.append(
                    _spanning_forest(
                        np.array(
                            [
                                left[match_idx // len(right)],
                                right[match_idx % len(right)],
                            ]
                        )
                    )
                )
        yield pa.record_batch(
            list(_spanning_forest(np.hstack(edges)).view(np.int64)), ["low", "high"]
        )


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return a minimal edge set with the same connected components. Input and output have one column per edge."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    node_idx = np.arange(len(nodes))
    roots = node_idx.copy()
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    return np.ascontiguousarray(np.array([nodes[roots], nodes])[:, roots != node_idx])
