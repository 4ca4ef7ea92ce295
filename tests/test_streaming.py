"""Tests that a streaming job restarted after a mid-batch failure matches an uninterrupted run."""

from __future__ import annotations

import pytest

from tests.rows import upsert_row, line_item_row, product_row, receipt_row, refund_row
from tests.support import (
    assert_matches_sql,
    crashing,
    collect_result,
    make_df,
    rewritten_folders,
    collect_sorted,
    file_mtimes,
    unreadable_but,
)
from tillhouse.crosscheck import load_sql_statements
from tillhouse.sources.batches import BatchTable, SnapshotTable
from tillhouse.sources.buckets import BucketTable, IdRangeBucketing
from tillhouse.sources.extract import SCHEMAS, Extract
from tillhouse.streaming.changes import CategoryReturns, ChangeMonitor, RefundSettlement
from tillhouse.streaming.ingest import CsvIngest
from tillhouse.streaming.job import read_file_stream
from tillhouse.streaming.replay import ReplayFeed
from tillhouse.streaming.sales import LineFact, MonthlyStoreSales

# Job name -> (job class, table class, column). The last two identify the write where the failure is injected.
JOBS = {
    "stream_csv_ingest": (CsvIngest, BatchTable, "line_total"),
    "stream_monthly_sales": (MonthlyStoreSales, SnapshotTable, "month"),
    "stream_fact_sales_item": (LineFact, BatchTable, "line_total"),
    "stream_category_returns": (CategoryReturns, SnapshotTable, "revenue_impact"),
    "stream_change_monitor": (ChangeMonitor, SnapshotTable, "window_start"),
    "stream_refund_settlement": (RefundSettlement, BucketTable, "change_count"),
}


@pytest.mark.parametrize("name", JOBS)
def test_restarted_job_does_not_lose_or_duplicate_records(
    spark, awkward_dir, folder, name
):
    job_class, table_class, column = JOBS[name]
    extract = Extract(spark, awkward_dir)
    feeds = [ReplayFeed(extract[table], waves=2) for table in job_class.sources]

    def run_job(wave: int):
        for feed in feeds:
            feed.release(wave)
        job = (
            job_class(folder, extract)
            if job_class is CategoryReturns
            else job_class(folder)
        )
        job.start(*(feed.stream for feed in feeds)).awaitTermination()
        return job

    run_job(0)
    with crashing(
        table_class, "write", lambda table, batch_id, df, *_: column in df.columns
    ):
        run_job(1)
    assert_matches_sql(
        collect_result(run_job(1).result()), awkward_dir, load_sql_statements()[name]
    )


def test_line_item_is_buffered_until_its_header_arrives(spark, folder):
    job = LineFact(folder)
    batches = [
        ([line_item_row(1, 7, 1), line_item_row(2, 8, 1)], []),
        ([], [receipt_row(7, "2020-01-01")]),
        ([line_item_row(3, 7, 1)], []),
    ]
    for batch_id, (line_items, headers) in enumerate(batches):
        job.store(
            job.prepare(
                make_df(spark, "sales_items", line_items),
                make_df(spark, "sales_transactions", headers),
            ),
            batch_id,
        )
    assert collect_sorted(job.result(), "item_id") == [(1,), (3,)]
    assert collect_sorted(job.waiting.read(), "item_id") == [(2,)]


def prepare_batch(spark, job, ids: range):
    rows_by_table = {
        "sales_items": [line_item_row(key, key + 1, 1) for key in ids],
        "sales_transactions": [receipt_row(key, "2025-01-01") for key in ids],
        "transaction_changes": [
            upsert_row(key, receipt_row(key, "2025-01-01")) for key in ids
        ],
        "return_changes": [
            upsert_row(key, refund_row(key, 1, "2025-01-01")) for key in ids
        ],
    }
    return job.prepare(
        *(make_df(spark, table, rows_by_table[table]) for table in job.sources)
    )


@pytest.mark.parametrize(
    "kind", [LineFact, ChangeMonitor, RefundSettlement, CategoryReturns]
)
def test_small_batch_reads_and_rewrites_only_one_state_bucket(
    spark, folder, tmp_path, kind
):
    rows_by_table = {
        "categories": [],
        "products": [product_row(1)],
        "product_returns": [],
    }
    extra_args = (
        [{name: make_df(spark, name, rows_by_table[name]) for name in rows_by_table}]
        if kind is CategoryReturns
        else []
    )
    job = kind(folder, *extra_args, IdRangeBucketing(width=10))
    job.store(prepare_batch(spark, job, range(0, 500, 10)), 0)
    mtimes_before = file_mtimes(tmp_path)
    with unreadable_but(tmp_path, "part=14"):
        job.store(prepare_batch(spark, job, range(71, 72)), 1)
    rewritten_buckets = {
        name.rpartition("/")[2]
        for name in rewritten_folders(tmp_path, mtimes_before)
        if "part=" in name
    }
    assert len(mtimes_before) >= 50 and rewritten_buckets == {"part=15"}


def test_stream_does_not_change_shuffle_partitions_of_parent_session(
    spark, folder, tmp_path
):
    receipts_df = read_file_stream(spark, str(tmp_path), SCHEMAS["sales_transactions"])
    stream_session = (
        MonthlyStoreSales(folder, state_partitions=3).prepare(receipts_df).sparkSession
    )
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (stream_session, spark)
    ] == ["3", "8"]
