"""Streaming sales aggregates and facts built from point-of-sale data."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from tillhouse.analytics.sales import monthly_sales
from tillhouse.concurrency import run_concurrently
from tillhouse.folders import Folder
from tillhouse.operators.frames import union_all
from tillhouse.sources.batches import BatchTable, SnapshotTable
from tillhouse.sources.buckets import BucketTable, IdRangeBucketing
from tillhouse.streaming.job import StreamJob
from tillhouse.warehouse.star import fact_sales


class MonthlyStoreSales(StreamJob):
    """Maintains each store's monthly totals. The state is one row per store and month, aggregated map-side."""

    sources = ("sales_transactions",)
    output_mode = "complete"

    def __init__(self, folder: Folder, state_partitions: int = 4):
        super().__init__(folder)
        self.state_partitions = state_partitions
        self.totals = SnapshotTable(folder / "monthly_sales")

    def prepare(self, transactions_df: DataFrame) -> DataFrame:
        # A query's shuffle partition count is fixed at first start, and every batch commits one state store
        # per partition. A count tuned for joins on a large cluster is far too high for this small state.
        return monthly_sales(
            fact_sales(
                _with_shuffle_partitions(transactions_df, self.state_partitions)
            ),
            per=["store_id"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.totals.read()


def _with_shuffle_partitions(stream_df: DataFrame, width: int) -> DataFrame:
    """Return the stream in a cloned session with `width` shuffle partitions, leaving other queries unaffected."""
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | {"spark.sql.shuffle.partitions": width}
    ).items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


class LineFact(StreamJob):
    """Builds the line item fact table from line item and header streams that may arrive in either order.

    A stream-stream join without a watermark would keep every line item in state indefinitely. This job
    buffers an item only until its header arrives. Headers and pending items are bucketed by transaction
    ID, and each batch reads only the buckets that its rows belong to.
    """

    sources = ("sales_items", "sales_transactions")

    LINE = ("item_id", "transaction_id", "product_id", "quantity", "line_total")
    HEADER = ("transaction_id", "transaction_date", "store_id", "customer_id")
    FACT = (*LINE[:3], *HEADER[1:], *LINE[3:])

    def __init__(self, folder: Folder, ranges: IdRangeBucketing = IdRangeBucketing()):
        super().__init__(folder)
        self.fact = BatchTable(folder / "fact_sales_item")
        self.headers = BucketTable(folder / "headers", "transaction_id", ranges)
        self.waiting = BucketTable(folder / "waiting_lines", "transaction_id", ranges)

    def prepare(self, items_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        tagged_dfs = [
            items_df.selectExpr(*self.LINE, "true AS is_line"),
            headers_df.selectExpr(*self.HEADER, "false AS is_line"),
        ]
        return union_all(tagged_dfs)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets = self.headers.buckets_of(batch_df)
        new_headers_df = batch_df.filter("NOT is_line").select(*self.HEADER)
        new_items_df = batch_df.filter("is_line").select(*self.LINE)
        self.headers.write(
            batch_id,
            union_all([new_headers_df, self.headers.read(buckets, before=batch_id)]),
            buckets,
        )

        headers_df = self.headers.read(buckets).selectExpr("*", "true AS matched")
        items_df = union_all(
            [new_items_df, self.waiting.read(buckets, before=batch_id)]
        )
        joined_df = items_df.join(headers_df, "transaction_id", "left").persist()
        try:
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.fact.write(
                    batch_id, joined_df.filter("matched").select(*self.FACT)
                ),
                lambda: self.waiting.write(
                    batch_id,
                    joined_df.filter("matched IS NULL").select(*self.LINE),
                    buckets,
                ),
            )
        finally:
            joined_df.unpersist()

    def result(self) -> DataFrame:
        return self.fact.read()
