"""Stored totals maintained incrementally from a change log, without a full recompute."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillhouse.folders import Folder
from tillhouse.operators.changes import (
    to_change_log,
    get_latest_changes,
    compute_change_images,
    get_latest_records,
)
from tillhouse.operators.frames import sum_partial_totals, union_all
from tillhouse.operators.joins import filter_by_id_ranges
from tillhouse.sources.batches import SnapshotTable
from tillhouse.sources.buckets import BucketTable, IdRangeBucketing
from tillhouse.sources.stored import StoredTable


class IncrementalTotals:
    """Totals over a `base` table, reflecting every change log applied so far.

    `summarize` aggregates rows into sums, grouped by `by` and any extra columns passed to it; `count`
    names the sum that holds the row count. Each change log adds the sums of its after images and
    subtracts those of its before images. The latest change per key is also stored, so duplicate and
    stale changes are ignored. Applying a change log reads only the affected id ranges.
    """

    def __init__(
        self,
        folder: Folder,
        base: DataFrame,
        *,
        key: str,
        summarize: Callable[[DataFrame, Sequence[str]], DataFrame],
        by: Sequence[str],
        count: str,
        ranges: IdRangeBucketing = IdRangeBucketing(),
    ):
        self._base, self._key = base, key
        self._summarize = summarize
        self._by = list(by)
        self._count = count
        self._initial = StoredTable(folder / "initial")
        self._totals = SnapshotTable(folder / "totals")
        self._changed = BucketTable(folder / "changed_rows", key, ranges)
        self._work = folder / "_work"
        if self._totals.last_number() is None:
            self._initial.replace(summarize(base, []))
            self._totals.write(0, self._initial.read())

    def initial(self) -> DataFrame:
        return self._initial.read()

    def current(self) -> DataFrame:
        return self._totals.read()

    def apply(self, changes: DataFrame) -> None:
        """Apply a change log. Writing the new totals is the commit point; until then, no change takes effect."""
        version = self._totals.last_number() + 1
        change_log = changes.select("change_id", "is_deleted", *self._base.columns)
        latest_changes = get_latest_changes(
            change_log, self._key, into=self._work / "incoming"
        )
        buckets = self._changed.buckets_of(latest_changes.rows)
        prior_changes = self._changed.read(buckets, before=version)
        self._changed.write(
            version,
            get_latest_records(
                union_all([latest_changes.rows, prior_changes]), self._key
            ),
            buckets,
        )

        history = union_all(
            [
                to_change_log(
                    filter_by_id_ranges(self._base, latest_changes.rows, self._key)
                ),
                prior_changes,
            ]
        )
        deltas = self._adjustments(
            compute_change_images(history, latest_changes, self._base.columns)
        )
        totals = sum_partial_totals(
            [self._totals.read(before=version), deltas], self._by
        )
        self._totals.write(version, totals.filter(f"{self._count} > 0"))

    def _adjustments(self, change_images: DataFrame) -> DataFrame:
        """Return signed deltas: the sums of the after images and the negated sums of the before images."""
        signed_images = change_images.selectExpr(
            "stack(2, 1, after, -1, before) AS (sign, image)"
        ).filter("image IS NOT NULL")
        totals_by_sign = self._summarize(
            signed_images.select("sign", "image.*"), ["sign"]
        )
        measures = (
            name for name in totals_by_sign.columns if name not in (*self._by, "sign")
        )
        return totals_by_sign.selectExpr(
            *self._by,
            *(f"if(sign = 1, {name}, -{name}) AS {name}" for name in measures),
        )
