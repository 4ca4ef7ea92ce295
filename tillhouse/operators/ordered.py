"""Window functions for groups that are too large for one task.

A window sends each group to a single task, and an unpartitioned window sends the whole table to one.
`scan` range-partitions the rows evenly, evaluates the window within each partition, and then corrects
the few groups that span a partition boundary using summaries of the other partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null
from tillhouse.operators.frames import union_all
from tillhouse.scratch import materialize


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into the steps that `scan` needs."""

    within: Callable[[WindowSpec], Column]
    """Computes the local result within one partition."""
    summary: Callable[[Column], Column]
    """Aggregates a partition's rows, given their sort key, into a summary for the other partitions."""
    carried: Callable[[Column, WindowSpec], Column]
    """Computes a partition's carry value from the summaries of the other partitions."""
    combine: Callable[[Column, Column], Column]
    """Combines `within` and `carried` into the final result. `carried` is null if there is no carry value."""


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column) -> Scan:
    """Build a scan for the sum of `value` up to and including the current row, treating nulls as 0."""
    return Scan(
        within=lambda window: F.sum(zero_if_null(value)).over(
            _through_current_row(window)
        ),
        summary=lambda sort_key: F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(_preceding_rows(window)),
        combine=lambda local, carry: local + zero_if_null(carry),
    )


def running_max(value: Column) -> Scan:
    """Build a scan for the maximum `value` up to and including the current row, ignoring nulls."""
    return Scan(
        within=lambda window: F.max(value).over(_through_current_row(window)),
        summary=lambda sort_key: F.max(value),
        carried=lambda summary, window: F.max(summary).over(_preceding_rows(window)),
        combine=F.greatest,
    )


def previous_row(*columns: str) -> Scan:
    """Build a scan that returns the previous row's `columns` as a struct, or null for the first row."""
    return _adjacent_row_scan(F.struct(*columns), F.lag, F.max_by)


def next_row(*columns: str) -> Scan:
    """Build a scan that returns the next row's `columns` as a struct, or null for the last row."""
    return _adjacent_row_scan(F.struct(*columns), F.lead, F.min_by)


def _adjacent_row_scan(
    row: Column, offset_fn: Callable, boundary_agg: Callable
) -> Scan:
    return Scan(
        within=lambda window: offset_fn(row).over(window),
        summary=lambda sort_key: boundary_agg(row, sort_key),
        carried=lambda summary, window: offset_fn(summary).over(window),
        combine=F.coalesce,
    )


def scan(
    rows: DataFrame, *, by: Sequence[str] = (), order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add a column for each of `scans`, computed over each `by` group in ascending `order`.

    `order` must be unique within a group. The partitions are materialized before use, because range
    boundaries come from a sample and would differ if they were recomputed after an executor failure.
    """
    partitioned = materialize(
        rows.repartitionByRange(*by, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    local_window = Window.partitionBy("_slice", *by).orderBy(*order)
    result_df = partitioned.withColumns(
        {name: spec.within(local_window) for name, spec in scans.items()}
    )
    if len(partitioned.inputFiles()) > 1:
        group_key = F.struct(F.lit(0).alias("_all"), *by)
        carry_df = _compute_partition_carry(
            partitioned.withColumn("_group", group_key), order, scans
        )
        result_df = result_df.withColumn("_group", group_key).join(
            F.broadcast(carry_df), ["_group", "_slice"], "left"
        )
        result_df = result_df.withColumns(
            {
                name: spec.combine(F.col(name), F.col(f"_carried_{name}"))
                for name, spec in scans.items()
            }
        )
    return result_df.select(*rows.columns, *scans)


def _compute_partition_carry(
    partitioned: DataFrame, order: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Compute carry values, at most two rows per partition: only a group that starts a partition can span several."""
    first_groups = (
        partitioned.groupBy("_slice")
        .agg(F.min("_group").alias("_group"))
        .select("_group")
    )
    summaries = (
        partitioned.join(F.broadcast(first_groups), "_group", "left_semi")
        .groupBy("_group", "_slice")
        .agg(
            *(
                spec.summary(F.struct(*order)).alias(name)
                for name, spec in scans.items()
            )
        )
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    carry_cols = (
        spec.carried(F.col(name), group_window).alias(f"_carried_{name}")
        for name, spec in scans.items()
    )
    return summaries.select("_group", "_slice", *carry_cols)


def add_surrogate_keys(rows: DataFrame, id_column: str, key_column: str) -> DataFrame:
    """Prepend a column of sequential surrogate keys (1, 2, ...), ordered by a unique id.

    The sorted rows are numbered within each partition and materialized. Only each partition's first number
    and row count are collected, to offset its keys past those of the preceding partitions.
    """
    sorted_df = rows.repartitionByRange(id_column).sortWithinPartitions(id_column)
    numbered_df = sorted_df.selectExpr(
        "spark_partition_id() AS _slice", "monotonically_increasing_id() AS _n", "*"
    )
    partitioned = materialize(numbered_df)
    partition_stats = (
        partitioned.groupBy("_slice")
        .agg(F.expr("min(_n)"), F.expr("count(*)"))
        .collect()
    )
    offsets, next_key = {}, 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_key - first_id
        next_key += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return partitioned.selectExpr(
        f"_n + array({offsets_sql})[_slice] AS {key_column}", *rows.columns
    )


def with_neighbourhood(
    rows: DataFrame,
    id_column: str,
    value_column: str,
    *,
    reach: int,
    name: str,
    block_rows: int = 100_000,
) -> DataFrame:
    """Add an array column `name` of the non-null `value_column` values within `reach` rows, ordered by a unique id.

    The sliding window includes the current row and runs in blocks, each padded with `reach` rows at both ends.
    """
    block_expr = f"explode(sequence((_place - {reach}) DIV {block_rows}, (_place + {reach}) DIV {block_rows})) AS _block"
    sliding_window = (
        Window.partitionBy("_block").orderBy("_place").rowsBetween(-reach, reach)
    )
    return (
        add_surrogate_keys(rows, id_column, "_place")
        .selectExpr("*", block_expr)
        .withColumn(name, F.collect_list(value_column).over(sliding_window))
        .filter(f"_block = _place DIV {block_rows}")
        .drop("_place", "_block")
    )


def as_of(
    rows: DataFrame,
    events: DataFrame,
    *,
    by: str,
    at: str,
    event_at: str,
    version: str,
    name: str,
) -> DataFrame:
    """Join each row to the event with the same `by` key and the highest `version` at or before its timestamp.

    The event is added as the struct column `name`, which is null if none matches or the row's key or timestamp is null.
    Rows and events are sorted into one timeline, which avoids a many-to-many join on hot keys.
    """
    payload_cols = [column for column in events.columns if column not in (by, version)]
    event_entries = events.dropna(subset=[by, event_at]).select(
        by,
        F.col(event_at).alias("_at"),
        F.struct(version, *payload_cols).alias("_event"),
    )
    row_entries = rows.select(
        by, F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row")
    )
    # Events have a null `_row`, so they sort before rows with the same timestamp.
    timeline = scan(
        union_all([event_entries.distinct(), row_entries]),
        by=[by],
        order=["_at", "_row", "_event"],
        **{name: running_max(F.col("_event"))},
    )
    return timeline.filter(F.col("_row").isNotNull()).select("_row.*", name)
