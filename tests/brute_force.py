"""Brute-force reference implementations of the graph and market basket algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np


def group_baskets(line_items: Iterable[tuple[int, int]]) -> list[set[int]]:
    baskets = defaultdict(set)
    for basket_id, item in line_items:
        baskets[basket_id].add(item)
    return list(baskets.values())


def count_pairs(
    baskets: list[set[int]], min_support_count: int
) -> list[tuple[int, int, int]]:
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return [
        (*pair, count)
        for pair, count in pair_counts.items()
        if count >= min_support_count
    ]


def frequent_itemsets(
    baskets: list[set[int]], min_support_count: int, prefix: tuple[int, ...] = ()
) -> dict[tuple, int]:
    itemset_counts = {}
    for item in set().union(*baskets):
        matching_baskets = [basket for basket in baskets if item in basket]
        if len(matching_baskets) >= min_support_count and (
            not prefix or item > prefix[-1]
        ):
            itemset_counts |= {
                (*prefix, item): len(matching_baskets)
            } | frequent_itemsets(matching_baskets, min_support_count, (*prefix, item))
    return itemset_counts


def pagerank(edges: list[tuple[int, int, int]]) -> dict[int, tuple[int, int, float]]:
    """Return each node's degree, weighted degree and exact PageRank score."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weights[
            nodes.index(dst), nodes.index(src)
        ] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, zip((weights > 0).sum(axis=0), weights.sum(axis=0), scores)))


def lowest_reachable(groups: Iterable[Iterable[int]]) -> dict[int, int]:
    """Merge overlapping groups into connected components and map each node to its component's minimum id."""
    components: list[set[int]] = []
    for group in map(set, groups):
        overlapping = [component for component in components if component & group]
        components = [
            component for component in components if not component & group
        ] + [group.union(*overlapping)]
    return {node: min(component) for component in components for node in component}
