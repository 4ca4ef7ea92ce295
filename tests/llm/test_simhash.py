from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    read_parquet_rows,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_sorted
from tillhouse.llm import queries, simhash


def fingerprint(text: str | None) -> int:
    tokens = words((text or "").encode().lower().decode())
    shingles = (
        [tokens[start : start + 4] for start in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_match_reference_implementation():
    texts = [*EDGE_CASE_TEXTS, "A b C", "a b c d e", "a " * 9, make_prose(0, 100_000)]
    assert simhash.fingerprints(pa.array(texts), 4).to_numpy().view(
        np.uint64
    ).tolist() == list(map(fingerprint, texts))


@pytest.mark.parametrize("cells", [0, 20, 5000, 2**24, 2**40])
def test_four_bit_flips_leave_at_least_one_cell_mask_unaffected(cells):
    masks = simhash.build_cell_masks(cells, 4)
    rng = random.Random(cells)
    masked_bits = [
        bit for bit in range(64) if any(mask >> bit & 1 for mask in masks)
    ] or range(64)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(masked_bits, 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.parametrize(
    "plan", [{}, {"tile_rows": 7}, {"tile_rows": 5, "cell_rows": 10}]
)
def test_tiled_search_finds_same_components_as_all_pairs(spark, plan):
    rng = random.Random(3)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for i in range(600):
        base_value = values[2] if i % 3 == 0 else rng.choice(values)
        values.append(
            base_value
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    signed = {value: value - 2**64 * (value >> 63) for value in values}
    distinct_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in signed.values()]
    )
    expected_edges = [
        (signed[a], signed[b])
        for a, b in combinations(signed, 2)
        if (a ^ b).bit_count() <= 4
    ]
    actual_edges = simhash.find_near_duplicate_edges(
        distinct_df, len(signed), 4, **plan
    ).collect()
    assert connected_components(signed.values(), actual_edges) == connected_components(
        signed.values(), expected_edges
    )


def test_simhash_groups_match_brute_force(spark, medium_dir):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    }
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    component_ids = connected_components(fingerprints, edges)
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert collect_sorted(queries.simhash_groups(spark, medium_dir)) == expected
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = make_prose(5, 3000)
    rows = [(None, text), (4, text), (4, text), (9, text + " more"), (2, None), (1, "")]
    rows += [(None, "no id"), (None, "no id"), (4, "x")]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "fingerprint", "doc_key", "is_first", "count"
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert (
        set(collect_sorted(deduped_df, "doc_id", "text"))
        == {(1, ""), (4, text), (4, "x"), (None, "no id")}
        and deduped_df.count() == 4
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(make_documents(spark, [])).collect() == []
