"""Streaming jobs that consume change logs, which may contain late and duplicate records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.returns import monthly_category_returns
from tillhouse.folders import Folder
from tillhouse.functions.calendar import hour_start
from tillhouse.functions.money import TOTAL_TYPE, is_processed
from tillhouse.operators.frames import sum_partial_totals, union_all
from tillhouse.sources.batches import SnapshotTable
from tillhouse.sources.buckets import BucketTable, IdRangeBucketing
from tillhouse.streaming.job import StreamJob
from tillhouse.warehouse.star import with_category_name
from tillhouse.warehouse.totals import IncrementalTotals


def append_new_changes(
    log: BucketTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate a batch against the stored log, then append and return the new changes.

    The log itself serves as the deduplication state. Duplicates within the batch are removed before
    the shuffle, which a streaming `dropDuplicates` would not do.
    """
    buckets = log.buckets_of(batch_df)
    new_df = batch_df.distinct().withColumn("batch", F.lit(batch_id).cast("bigint"))
    existing_df = log.read(buckets, before=batch_id)
    if existing_df is not None:
        new_df = new_df.join(existing_df, "change_id", "left_anti")
    log.write(batch_id, union_all([existing_df, new_df]), buckets)
    return log.read(buckets).filter(F.col("batch") == batch_id)


class ChangeMonitor(StreamJob):
    """Stores deduplicated transaction changes and counts volume, duplicates, voids and backdated sales by hour."""

    sources = ("transaction_changes",)

    def __init__(self, folder: Folder, ranges: IdRangeBucketing = IdRangeBucketing()):
        super().__init__(folder)
        self.log = BucketTable(folder / "change_log", "change_id", ranges)
        self.hours = SnapshotTable(folder / "hours")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        window_start = hour_start("changed_at").alias("window_start")
        received_df = batch_df.select(window_start, F.expr("1L AS received_rows"))
        changes_df = append_new_changes(self.log, batch_df, batch_id).select(
            window_start,
            F.expr("1L AS change_count"),
            F.expr("bigint(is_deleted) AS delete_count"),
            F.expr(
                "bigint(NOT is_deleted AND transaction_date < date(changed_at)) AS backdated_count"
            ),
            F.expr(
                f"cast(if(is_deleted, NULL, net_amount) AS {TOTAL_TYPE}) AS net_total"
            ),
        )
        self.hours.write(
            batch_id,
            sum_partial_totals(
                [received_df, changes_df, self.hours.read(before=batch_id)],
                ["window_start"],
            ),
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class RefundSettlement(StreamJob):
    """Tracks each refund's current status and when it was first processed.

    The status table has one row per return: its change count, latest change and first processed change.
    These aggregates can be merged in any order, so the full history never needs to be collected.
    """

    sources = ("return_changes",)

    def __init__(self, folder: Folder, ranges: IdRangeBucketing = IdRangeBucketing()):
        super().__init__(folder)
        self.log = BucketTable(folder / "change_log", "change_id", ranges)
        self.status = BucketTable(folder / "status", "return_id", ranges)

    def prepare(self, changes_df: DataFrame) -> DataFrame:
        state = (
            F.when(F.col("is_deleted"), "cancelled")
            .when(is_processed(), "processed")
            .otherwise("unpaid")
        )
        return changes_df.select(
            "change_id", "changed_at", "return_id", "return_date", state.alias("state")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        status_df = append_new_changes(self.log, batch_df, batch_id).selectExpr(
            "return_id",
            "1L AS change_count",
            "struct(change_id, state) AS newest",
            "if(state = 'processed', struct(change_id, changed_at, return_date), NULL) AS processed",
        )
        buckets = self.status.buckets_of(status_df)
        status_df = union_all([status_df, self.status.read(buckets, before=batch_id)])
        merged_df = status_df.groupBy("return_id").agg(
            F.sum("change_count").alias("change_count"),
            F.max("newest").alias("newest"),
            F.min("processed").alias("processed"),
        )
        self.status.write(batch_id, merged_df, buckets)

    def result(self) -> DataFrame:
        return self.status.read().selectExpr(
            "return_id",
            "change_count",
            "newest.state",
            "processed.changed_at AS processed_at",
            "bigint(datediff(date(processed.changed_at), processed.return_date)) AS days_to_refund",
        )


class CategoryReturns(StreamJob):
    """Incrementally aggregates returned units and paid refunds by month and category, starting from an extract."""

    sources = ("return_changes",)

    def __init__(
        self,
        folder: Folder,
        extract: Mapping[str, DataFrame],
        ranges: IdRangeBucketing = IdRangeBucketing(),
    ):
        super().__init__(folder)
        self.categories = extract["categories"]
        self.totals = IncrementalTotals(
            folder,
            extract["product_returns"].drop(
                "transaction_id", "item_id", "customer_id", "return_reason"
            ),
            key="return_id",
            summarize=lambda df, per: monthly_category_returns(
                df, extract["products"], per
            ),
            by=["month", "category_id"],
            count="return_count",
            ranges=ranges,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.apply(batch_df)

    def result(self) -> DataFrame:
        return with_category_name(self.totals.current(), self.categories)
