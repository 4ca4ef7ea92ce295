"""Exact sets of whole numbers, 64 to a row.

Grouping by `block_of` a number and taking the `bit_or` of its `bit_of` keeps all that grouping by the
number itself would say about which numbers occur. Ids and amounts lie close together, so up to 64
times fewer rows are shuffled.
"""

from __future__ import annotations


def block_index(expr: str) -> str:
    """Return SQL for the index of the 64-value block that contains an integer."""
    return f"(({expr}) - pmod({expr}, 64)) DIV 64"


def bit_mask(expr: str) -> str:
    """Return SQL for an integer's single-bit mask within its block, or 0 for null."""
    return f"coalesce(shiftleft(1L, int(pmod({expr}, 64))), 0L)"


def parse_canonical_integer(expr: str) -> str:
    """Return SQL that parses up to 18 digits with no leading zero as a bigint, else null. The mapping is one-to-one."""
    return rf"CASE WHEN {expr} RLIKE r'^(?:0|[1-9][0-9]{{0,17}})\z' THEN bigint({expr}) END"
