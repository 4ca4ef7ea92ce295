"""Tests for the calendar and for the consistency of facts, dimensions and aggregates across reruns and crashes."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    upsert_row,
    customer_row,
    delete_row,
    line_item_row,
    receipt_row,
    refund_row,
)
from tests.support import (
    crashing,
    make_df,
    rewritten_folders,
    collect_sorted,
    file_mtimes,
    unreadable_but,
    write_extract,
)
from tillhouse.period import Period
from tillhouse.sources.batches import SnapshotTable
from tillhouse.sources.buckets import IdRangeBucketing
from tillhouse.sources.layer import Layer
from tillhouse.sources.stored import StoredTable
from tillhouse.warehouse import erasure, queries, star
from tillhouse.warehouse.calendar import build_calendar
from tillhouse.warehouse.customers import CustomerDimension, build_tier_history
from tillhouse.warehouse.dated import DatedTable, with_merge_metadata
from tillhouse.warehouse.lines import CurrentLines
from tillhouse.warehouse.restatements import monthly_sales_totals

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 10) for month in range(1, 5))
RECEIPTS = [
    receipt_row(1, JANUARY),
    receipt_row(2, FEBRUARY),
    receipt_row(3, MARCH),
    receipt_row(4, MARCH),
]
CHANGE_LOG = [
    upsert_row(5, receipt_row(2, APRIL, 20)),
    upsert_row(4, receipt_row(2, FEBRUARY, 99)),
    upsert_row(5, receipt_row(2, APRIL, 20)),
    delete_row(6, RECEIPTS[2]),
    upsert_row(7, receipt_row(9, None, 90)),
]
MERGED = [(1, JANUARY, 10), (2, APRIL, 20), (4, MARCH, 10), (9, None, 90)]
STALE_CHANGE_LOG = [
    upsert_row(1, receipt_row(3, MARCH, 77)),
    delete_row(2, RECEIPTS[1]),
]


def sales_fact(folder) -> DatedTable:
    return DatedTable(folder / "fact", "transaction_date", "transaction_id")


def read_fact_rows(folder, period: Period | None = None) -> list[tuple]:
    return collect_sorted(
        sales_fact(folder).read(period),
        "transaction_id",
        "transaction_date",
        "net_amount",
    )


def test_calendar_matches_standard_library(spark):
    days = build_calendar(spark, Period.years(1999, 2028)).collect()
    assert len(days) == 10_958
    for row in days:
        assert (
            f"{row.date_key} {row.week_of_year:02} {row.day_of_week - 1}"
            == f"{row.full_date:%Y%m%d %U %w}"
        )
        assert row.is_weekend == (row.full_date.weekday() >= 5)


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period.parse("2024-03-02", "2024-03-01")


@pytest.mark.parametrize(
    ("days", "earlier"),
    [
        ("2024-02-29 2024-02-29", "2023-02-28 2023-02-28"),
        ("2024-02-01 2024-02-28", "2023-02-01 2023-02-28"),
        ("2025-02-01 2025-02-28", "2024-02-01 2024-02-29"),
    ],
)
def test_year_before_handles_leap_days(days, earlier):
    assert Period.parse(*days.split()).year_before() == Period.parse(*earlier.split())


def test_merge_moves_rows_between_partitions_and_skips_unaffected_partitions(
    spark, folder, tmp_path
):
    sales_fact(folder).create(
        with_merge_metadata(make_df(spark, "sales_transactions", RECEIPTS))
    )
    (january_partition,) = (tmp_path / "fact").glob("*=2024-01-*")
    mtimes_before = file_mtimes(january_partition)
    sales_fact(folder).merge(make_df(spark, "transaction_changes", CHANGE_LOG))
    assert read_fact_rows(folder) == MERGED
    assert read_fact_rows(folder, Period(FEBRUARY, MARCH)) == [(4, MARCH, 10)]
    assert file_mtimes(january_partition) == mtimes_before


def test_duplicate_and_stale_changes_do_not_rewrite_files(spark, folder, tmp_path):
    sales_fact(folder).create(
        with_merge_metadata(make_df(spark, "sales_transactions", RECEIPTS))
    )
    sales_fact(folder).merge(make_df(spark, "transaction_changes", CHANGE_LOG))
    mtimes_before = file_mtimes(tmp_path / "fact")
    sales_fact(folder).merge(
        make_df(spark, "transaction_changes", CHANGE_LOG + STALE_CHANGE_LOG)
    )
    assert file_mtimes(tmp_path / "fact") == mtimes_before


def test_merge_recovers_from_crash_during_partition_overwrite(spark, folder, tmp_path):
    sales_fact(folder).create(
        with_merge_metadata(make_df(spark, "sales_transactions", RECEIPTS))
    )
    with crashing(StoredTable, "replace"):
        sales_fact(folder).merge(make_df(spark, "transaction_changes", CHANGE_LOG))
    for file in (tmp_path / "fact").glob(f"*={MARCH}/*.parquet"):
        file.unlink()
    sales_fact(folder).merge(make_df(spark, "transaction_changes", CHANGE_LOG))
    assert read_fact_rows(folder) == MERGED


def test_reload_overwrites_only_partitions_in_period(spark, folder, tmp_path):
    existing_rows = [receipt_row(key, f"2024-03-0{key}") for key in range(1, 6)]
    sales_fact(folder).create(make_df(spark, "sales_transactions", existing_rows))
    mtimes_before = file_mtimes(tmp_path / "fact")
    source_df = make_df(
        spark,
        "sales_transactions",
        [receipt_row(key, f"2024-03-0{key}", 20) for key in (1, 2, 4, 5)],
    )
    sales_fact(folder).reload(source_df, Period.parse("2024-03-02", "2024-03-04"))
    assert [(key, amount) for key, _, amount in read_fact_rows(folder)] == [
        (1, 10),
        (2, 20),
        (4, 20),
        (5, 10),
    ]
    assert rewritten_folders(tmp_path / "fact", mtimes_before) == {
        f"transaction_date=2024-03-0{day}" for day in (2, 3, 4)
    }


def test_compaction_minimizes_file_count_sorts_files_and_recovers_from_crash(
    spark, folder, tmp_path
):
    fact = DatedTable(
        folder / "fact", "transaction_date", "transaction_id", ["store_id"]
    )
    days = [JANUARY, *[FEBRUARY] * 6, *[MARCH] * 25]
    receipts = [
        receipt_row(key, day, store=key * 7 % 5) for key, day in enumerate(days)
    ]
    for batch_index in range(4):
        fact.append(make_df(spark, "sales_transactions", receipts[batch_index::4]))
    mtimes_before = file_mtimes(tmp_path / "fact")
    rows_before = collect_sorted(fact.read())
    with crashing(StoredTable, "replace"):
        fact.compact(rows_per_file=10)
    fact.compact(rows_per_file=10)

    assert collect_sorted(fact.files()) == [
        (JANUARY, 1, 1, 1),
        (FEBRUARY, 1, 6, 6),
        (MARCH, 3, 25, 10),
    ]
    assert collect_sorted(fact.read()) == rows_before and len(rows_before) == len(
        receipts
    )
    assert rewritten_folders(tmp_path / "fact", mtimes_before) == {
        f"transaction_date={day}" for day in (FEBRUARY, MARCH)
    }
    for file in (tmp_path / "fact").rglob("*.parquet"):
        store_ids = pq.ParquetFile(file).read()["store_id"].to_pylist()
        assert store_ids == sorted(store_ids)
    assert fact.compact(rows_per_file=10) == []


def test_transaction_changes_propagate_to_line_items(spark, folder, tmp_path):
    items_df = make_df(
        spark,
        "sales_items",
        [
            line_item_row(key, transaction_id, 1)
            for key, transaction_id in enumerate([1, 2, 2, 3, 4, 9, 77])
        ],
    )
    current_lines = CurrentLines(folder / "lines")
    current_lines.create(items_df, make_df(spark, "sales_transactions", RECEIPTS))
    mtimes_before = file_mtimes(tmp_path / "lines")
    current_lines.follow(make_df(spark, "transaction_changes", CHANGE_LOG), items_df)
    assert collect_sorted(
        current_lines.read(), "item_id", "transaction_date", "last_change_id"
    ) == [
        (0, JANUARY, None),
        (1, APRIL, 5),
        (2, APRIL, 5),
        (4, MARCH, None),
        (5, None, 7),
    ]
    assert f"transaction_date={JANUARY}" not in rewritten_folders(
        tmp_path / "lines", mtimes_before
    )
    current_lines.follow(
        make_df(
            spark, "transaction_changes", [*CHANGE_LOG, upsert_row(8, RECEIPTS[2])]
        ),
        items_df,
    )
    assert collect_sorted(
        current_lines.read().filter("last_change_id > 7"), "item_id", "transaction_date"
    ) == [(3, MARCH)]


def test_rerun_completes_interrupted_erasure_and_leaves_no_copies(spark, tmp_path):
    closed = customer_row(1)
    reopened = customer_row(2)
    tables = {
        "customers": [closed, reopened],
        "customer_changes": [
            upsert_row(1, closed),
            delete_row(2, closed),
            delete_row(3, reopened),
            upsert_row(4, reopened),
        ],
        "sales_transactions": [
            receipt_row(key, MARCH, buyer=customer_id)
            for key, customer_id in enumerate([1, 2, None])
        ],
        "product_returns": [refund_row(1, 1, MARCH)],
    }
    layer = Layer(spark, str(tmp_path))
    layer.replace_all(
        {
            name: make_df(spark, name, tables.get(name, []))
            for name in erasure.PERSONAL_TABLES
        }
    )
    with crashing(
        StoredTable, "replace", lambda table, *_: table.folder.name == "product_returns"
    ):
        erasure.erase_closed_accounts(layer)
    assert erasure.erase_closed_accounts(layer)["customer_changes"] == 2

    assert collect_sorted(layer["sales_transactions"], "customer_id", "net_amount") == [
        (2, 10),
        (None, 10),
        (None, 10),
    ]
    arrow_tables = (pq.ParquetFile(file).read() for file in tmp_path.rglob("*.parquet"))
    assert {
        key for table in arrow_tables for key in table["customer_id"].to_pylist()
    } == {2, None}
    mtimes_before = file_mtimes(tmp_path)
    assert (
        not any(erasure.erase_closed_accounts(layer).values())
        and file_mtimes(tmp_path) == mtimes_before
    )


def test_returns_merge_reports_each_outcome(spark, tmp_path):
    statuses = ["Open", "Processed", "Open"]
    existing_rows = [
        refund_row(key, 1, MARCH, amount=8, status=status)
        for key, status in enumerate(statuses)
    ]
    new_row = refund_row(5, 1, APRIL, amount=3, status="Processed\r")
    changes = [
        upsert_row(1, (*existing_rows[0][:-1], "PROCESSED")),
        delete_row(2, existing_rows[1]),
        upsert_row(3, existing_rows[2]),
        upsert_row(4, new_row),
    ]
    tables = {
        "product_returns": existing_rows,
        "return_changes": [*changes, delete_row(5, refund_row(6, 1, MARCH))],
    }
    merged_df = queries.merge_fact_returns(spark, write_extract(tmp_path, tables))
    assert collect_sorted(merged_df, "return_id", "outcome", "processed_delta") == [
        (0, "updated", 8),
        (1, "deleted", -8),
        (2, "unchanged", 0),
        (5, "inserted", 0),
        (6, "ignored", 0),
    ]


def test_tier_history_skips_noop_updates_and_starts_new_version_after_closure(spark):
    def with_change_hour(hour: int, row: tuple) -> tuple:
        return row[0], datetime(2025, 2, 1, hour), *row[2:]

    plus_row = customer_row(1, "Plus")
    changes = [
        upsert_row(1, customer_row(1)),
        upsert_row(2, plus_row),
        upsert_row(2, plus_row),
        delete_row(3, plus_row),
        upsert_row(4, plus_row),
    ]
    changes_df = make_df(
        spark, "customer_changes", [with_change_hour(row[0], row) for row in changes]
    )
    history_df = build_tier_history(
        make_df(spark, "customers", [customer_row(1)]), changes_df
    )
    assert collect_sorted(
        history_df.selectExpr(
            "version_no", "loyalty_tier", "hour(valid_from)", "hour(valid_to)"
        )
    ) == [
        (1, "Basic", None, 2),
        (2, "Plus", 2, 3),
        (3, "Plus", 4, None),
    ]


def test_clustering_splits_large_partition_into_sorted_files(
    spark, folder, tmp_path, many_slices
):
    receipts_df = make_df(
        spark,
        "sales_transactions",
        [receipt_row(key, MARCH, store=key * 7 % 5) for key in range(200)],
    )
    DatedTable(
        folder / "fact", "transaction_date", "transaction_id", ["store_id"]
    ).create(receipts_df)
    files = sorted((tmp_path / "fact" / f"transaction_date={MARCH}").glob("*.parquet"))
    store_ids = [
        store_id
        for file in files
        for store_id in pq.ParquetFile(file).read()["store_id"].to_pylist()
    ]
    assert len(files) > 1
    assert store_ids == sorted(store_ids)


def test_surrogate_keys_are_stable_across_replayed_and_late_changes(
    spark, folder, tmp_path
):
    dimension = CustomerDimension(folder / "dim")
    dimension.create(make_df(spark, "customers", [customer_row(10), customer_row(30)]))
    initial_changes = [
        upsert_row(5, customer_row(20, "Plus")),
        delete_row(6, customer_row(30)),
        delete_row(9, customer_row(5)),
    ]
    late_changes = [
        upsert_row(1, customer_row(20, "Old")),
        upsert_row(2, customer_row(30, "Gold")),
        upsert_row(3, customer_row(5)),
    ]
    for changes in (initial_changes, initial_changes + late_changes):
        dimension.upsert(make_df(spark, "customer_changes", changes))
    assert collect_sorted(
        dimension.read(), "customer_key", "customer_id", "loyalty_tier", "is_deleted"
    ) == [
        (1, 10, "Basic", False),
        (2, 30, "Gold", True),
        (3, 20, "Plus", False),
        (4, 5, "Basic", True),
    ]
    mtimes_before = file_mtimes(tmp_path / "dim")
    dimension.upsert(make_df(spark, "customer_changes", late_changes + initial_changes))
    assert file_mtimes(tmp_path / "dim") == mtimes_before


def test_upsert_touches_one_id_range_and_keys_stay_contiguous_after_crash(
    spark, folder, tmp_path
):
    dimension = CustomerDimension(folder / "dim", IdRangeBucketing(width=10))
    dimension.create(
        make_df(spark, "customers", [customer_row(key) for key in range(0, 500, 5)])
    )
    mtimes_before = file_mtimes(tmp_path / "dim")
    with unreadable_but(tmp_path / "dim", "id_range=7"):
        dimension.upsert(
            make_df(spark, "customer_changes", [upsert_row(1, customer_row(71))])
        )
    assert rewritten_folders(tmp_path / "dim", mtimes_before) == {"id_range=7"}

    with crashing(StoredTable, "replace"):
        dimension.upsert(
            make_df(spark, "customer_changes", [upsert_row(2, customer_row(900))])
        )
    dimension.upsert(
        make_df(spark, "customer_changes", [upsert_row(3, customer_row(1))])
    )
    inserted_df = dimension.read().filter("customer_key > 100")
    assert collect_sorted(inserted_df, "customer_key", "customer_id") == [
        (101, 71),
        (102, 900),
        (103, 1),
    ]


def test_rebuilding_dimension_discards_previous_deletes(spark, folder):
    dimension = CustomerDimension(folder / "dim")
    for changes in (
        [delete_row(9, customer_row(1))],
        [upsert_row(1, customer_row(1, "Plus"))],
    ):
        dimension.create(make_df(spark, "customers", [customer_row(1)]))
        dimension.upsert(make_df(spark, "customer_changes", changes))
    assert collect_sorted(dimension.read(), "loyalty_tier", "is_deleted") == [
        ("Plus", False)
    ]


def test_totals_are_not_double_counted_after_crash_replay_or_stale_changes(
    spark, folder
):
    def apply_changes(changes: list[tuple]) -> list[tuple]:
        totals = monthly_sales_totals(
            folder, star.fact_sales(make_df(spark, "sales_transactions", RECEIPTS))
        )
        totals.apply(
            star.with_gross_amount(make_df(spark, "transaction_changes", changes))
        )
        return collect_sorted(
            totals.current().selectExpr(
                "month(month)", "total_revenue", "transaction_count"
            )
        )

    with crashing(
        SnapshotTable,
        "write",
        lambda table, batch_id, df: batch_id == 1 and "total_revenue" in df.columns,
    ):
        apply_changes(CHANGE_LOG)
    assert (
        apply_changes(CHANGE_LOG)
        == apply_changes(CHANGE_LOG + STALE_CHANGE_LOG)
        == [(1, 10, 1), (3, 10, 1), (4, 20, 1)]
    )
