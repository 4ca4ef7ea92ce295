"""Operators for change data capture (CDC) logs.

Each log record has `change_id`, `changed_at` and `is_deleted`, followed by the full row after the change.
The highest `change_id` for a key is its latest change. Records may arrive late or be duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import Folder
from tillhouse.operators.joins import KeyedRows

LOG_COLUMNS = ("change_id", "changed_at", "is_deleted")


def get_latest_records(
    df: DataFrame, key: str, version_col: str = "change_id"
) -> DataFrame:
    """Deduplicate by key, keeping the record with the highest version.

    Spark applies the window group limit both before and after the shuffle, so each task shuffles
    only one row per key, even for heavily skewed keys.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {key} ORDER BY {version_col} DESC) AS _age"
    )
    return df.selectExpr("*", row_number_expr).filter("_age = 1").drop("_age")


def get_latest_changes(
    changes: DataFrame, key: str, into: Folder | None = None
) -> KeyedRows:
    """Return the latest change for each key in a change log."""
    return KeyedRows(get_latest_records(changes, key), key, into=into)


def compute_change_images(
    target: DataFrame, changes: KeyedRows, columns: Sequence[str]
) -> DataFrame:
    """Return the key, `change_id`, and `before` and `after` row images for the latest changes to a table.

    `target` is the table in change log format: a null `change_id` marks a row that was never changed,
    and it may contain deletes and superseded versions. `before` is a struct of its data columns and
    `after` is a struct of `columns`; each is null if the row does not exist. Changes that are not newer
    than the stored version are ignored, so replaying a log is idempotent.
    """
    key = changes.key
    data_cols = [name for name in target.columns if name not in LOG_COLUMNS]
    before_images = get_latest_records(changes.matching(target), key).selectExpr(
        key, "change_id AS _held", f"{_row_image(data_cols)} AS before"
    )
    return (
        changes.rows.selectExpr(key, "change_id", f"{_row_image(columns)} AS after")
        .join(before_images, key, "left")
        .filter("_held IS NULL OR change_id > _held")
        .select(key, "change_id", "before", "after")
    )


def _row_image(columns: Sequence[str]) -> str:
    return f"if(is_deleted, NULL, struct({', '.join(columns)}))"


def to_change_log(df: DataFrame) -> DataFrame:
    """Convert a table to change log format, marking every row as never changed."""
    return df.selectExpr("*", "bigint(NULL) AS change_id", "false AS is_deleted")


def diff_snapshots(
    old_snapshot: DataFrame, new_snapshot: DataFrame, key: str, version: int
) -> DataFrame:
    """Return the upserts and deletes between two full snapshots of a table, ready to be merged.

    There is at most one change per key. Each has `version` as its `change_id` and no `changed_at`.
    """
    value_cols = [name for name in new_snapshot.columns if name != key]
    before = old_snapshot.select(key, F.struct(*value_cols).alias("before"))
    after = new_snapshot.select(key, F.struct(*value_cols).alias("after"))
    return (
        before.join(after, key, "full")
        .filter("NOT before <=> after")
        .selectExpr(
            f"{version}L AS change_id", "after IS NULL AS is_deleted", key, "after.*"
        )
    )
