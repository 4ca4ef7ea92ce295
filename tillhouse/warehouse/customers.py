"""Customer dimension upserts, SCD Type 2 history and point-in-time loyalty tier lookups."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import Folder
from tillhouse.functions.calendar import combine_date_time
from tillhouse.operators.changes import to_change_log, get_latest_records
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import KeyedRows
from tillhouse.operators.ordered import (
    as_of,
    next_row,
    previous_row,
    running_sum,
    scan,
    add_surrogate_keys,
)
from tillhouse.schema import CUSTOMERS
from tillhouse.sources.buckets import BucketTable, IdRangeBucketing
from tillhouse.sources.stored import StoredTable
from tillhouse.warehouse import keyed

CLUSTER_COLUMNS = ("loyalty_tier", "city")

_HIGHEST_KEY = "highest_key"


class CustomerDimension:
    """The customer dimension table. Facts reference it, so it uses stable surrogate keys and soft deletes.

    It is partitioned by ID range and clustered within each range. An upsert reads only the affected ranges.
    """

    def __init__(self, folder: Folder, ranges: IdRangeBucketing = IdRangeBucketing()):
        self._ranges = ranges
        self._table = StoredTable(
            folder, partition_by="id_range", cluster_by=CLUSTER_COLUMNS
        )
        self._closures = BucketTable(
            self._table.workspace / "closures", "customer_id", ranges
        )

    def create(self, customers_df: DataFrame) -> None:
        """Rebuild the dimension with new surrogate keys, discarding all previously applied changes."""
        dimension_df = to_change_log(keyed.dim_customer(customers_df))
        with self._numbering_up_to(dimension_df.count()):
            self._table.create(self._with_range(dimension_df))
        if self._closures.read() is not None:
            self._closures.write(self._closures.next_batch(), _closures(dimension_df))

    def read(self) -> DataFrame:
        return self._table.read().select(
            "customer_key", *CUSTOMERS.columns, "is_deleted"
        )

    def last_change_id(self) -> int | None:
        """Return the highest applied change ID, or None if there is none."""
        self._table.recover()
        closures_df = self._closures.read()
        change_id_dfs = [
            self._table.read().select("change_id"),
            closures_df and closures_df.selectExpr("closed_by AS change_id"),
        ]
        return union_all(change_id_dfs).agg(F.max("change_id")).first()[0]

    def upsert(self, changes_df: DataFrame) -> None:
        """Apply a change log, which may overlap or predate logs that were already applied.

        Each row stores the ID of the change that set its values. Account closures are stored separately
        as tombstones, because one may arrive before the change that opens the account. A log with
        no new changes does not rewrite the dimension.
        """
        self._table.recover()
        accounts_df = changes_df.groupBy("customer_id").agg(
            F.bool_or("is_deleted").alias("closes")
        )
        incoming_keys = KeyedRows(accounts_df, "customer_id", closes="bool_or(closes)")
        buckets = self._closures.buckets_of(incoming_keys.rows)
        if incoming_keys.measured["closes"]:
            self._record_closures(changes_df, buckets)
        existing_df = self._table.read(list(map(str, buckets)))
        closures_df = self._closures.read(buckets) or _closures(changes_df)
        upserts = KeyedRows(
            self._with_range(
                _get_changed_customers(
                    incoming_keys.matching(existing_df), changes_df, closures_df
                )
            ),
            "customer_id",
            added="count_if(customer_key IS NULL)",
            ranges="collect_set(string(id_range))",
        )
        if partitions := list(upserts.measured["ranges"]):
            max_key = self._highest_key()
            unchanged_df = upserts.excluding(self._table.read(partitions))
            output_dfs = [upserts.rows.filter("customer_key IS NOT NULL"), unchanged_df]
            if upserts.measured["added"]:
                output_dfs.append(
                    _assign_new_customer_keys(
                        max_key, upserts.rows.filter("customer_key IS NULL")
                    )
                )
            with self._numbering_up_to(max_key + upserts.measured["added"]):
                self._table.rewrite(union_all(output_dfs), partitions)

    def _with_range(self, df: DataFrame) -> DataFrame:
        return df.withColumn("id_range", self._ranges.bucket("customer_id"))

    def _record_closures(self, changes_df: DataFrame, buckets: list[int]) -> None:
        """Merge incoming account closures with the stored ones, keeping the latest per customer."""
        closures_df = union_all([self._closures.read(buckets), _closures(changes_df)])
        self._closures.write(
            self._closures.next_batch(),
            get_latest_records(closures_df, "customer_id", "closed_by"),
            buckets,
        )

    @contextmanager
    def _numbering_up_to(self, max_key: int) -> Iterator[None]:
        """Save the maximum surrogate key once a write succeeds. After a failure, it is recomputed from the table."""
        self._table.workspace.write_note(_HIGHEST_KEY, "")
        yield
        self._table.workspace.write_note(_HIGHEST_KEY, str(max_key))

    def _highest_key(self) -> int:
        saved_max_key = self._table.workspace.read_note(_HIGHEST_KEY)
        return int(
            saved_max_key
            or self._table.read().agg(F.max("customer_key")).first()[0]
            or 0
        )


def _get_changed_customers(
    existing_df: DataFrame, changes_df: DataFrame, closures_df: DataFrame
) -> DataFrame:
    """Return the latest state of each new or changed customer. New customers have a null surrogate key."""
    previous_df = existing_df.selectExpr(
        "customer_id",
        "customer_key",
        "change_id AS held_change",
        "is_deleted AS was_deleted",
    )
    return (
        get_latest_records(
            union_all(
                [existing_df.drop("customer_key"), changes_df.filter("NOT is_deleted")]
            ),
            "customer_id",
        )
        .join(previous_df, "customer_id", "left")
        .join(closures_df, "customer_id", "left")
        .withColumn(
            "is_deleted",
            F.expr(
                "closed_by IS NOT NULL AND (change_id IS NULL OR closed_by > change_id)"
            ),
        )
        .filter("NOT (change_id <=> held_change AND is_deleted <=> was_deleted)")
        .select("customer_key", *CUSTOMERS.columns, "change_id", "is_deleted")
    )


def _assign_new_customer_keys(max_key: int, new_customers_df: DataFrame) -> DataFrame:
    keyed_df = add_surrogate_keys(
        new_customers_df.drop("customer_key"), "customer_id", "customer_key"
    )
    return keyed_df.withColumn("customer_key", F.col("customer_key") + max_key)


def _closures(changes_df: DataFrame) -> DataFrame:
    return (
        changes_df.filter("is_deleted")
        .groupBy("customer_id")
        .agg(F.max("change_id").alias("closed_by"))
    )


def build_tier_history(customers_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's loyalty tier and city.

    The version from the extract has a null `valid_from`. An account closure ends a version without starting
    a new one. Updates that change neither tier nor city, including duplicates, are ignored.
    """
    tracked_cols = ("is_deleted", "loyalty_tier", "city")
    states_df = union_all([to_change_log(customers_df), changes_df]).selectExpr(
        "customer_id",
        "change_id",
        "changed_at",
        "is_deleted",
        *(
            f"if(is_deleted, NULL, {name}) AS {name}"
            for name in ("loyalty_tier", "city")
        ),
    )
    window_args = {"by": ["customer_id"], "order": ["change_id"]}
    lagged_df = scan(
        states_df.distinct(), **window_args, before=previous_row(*tracked_cols)
    )
    changed_df = lagged_df.filter(
        ~F.col("before").eqNullSafe(F.struct(*tracked_cols))
    ).drop("before")
    versions_df = scan(
        changed_df,
        **window_args,
        version_no=running_sum(F.expr("bigint(NOT is_deleted)")),
        next=next_row("changed_at"),
    )
    return versions_df.filter("NOT is_deleted").selectExpr(
        "customer_id",
        "version_no",
        "loyalty_tier",
        "city",
        "changed_at AS valid_from",
        "next.changed_at AS valid_to",
        "next IS NULL AS is_current",
    )


def lookup_tier_at_sale(
    sale_changes_df: DataFrame, customer_changes_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Enrich each new or corrected sale with the customer's loyalty tier as of the time of sale.

    `tier_source` indicates where the tier came from: `change`, `extract` or `none`.
    """
    sold_at = combine_date_time("transaction_date", "transaction_time").alias("sold_at")
    sales_df = get_latest_records(sale_changes_df, "transaction_id").filter(
        "NOT is_deleted"
    )
    tiers_df = customer_changes_df.selectExpr(
        "customer_id",
        "change_id",
        "changed_at",
        "if(is_deleted, NULL, loyalty_tier) AS tier",
    )
    joined_df = as_of(
        sales_df.select("transaction_id", "customer_id", sold_at, "net_amount"),
        tiers_df,
        by="customer_id",
        at="sold_at",
        event_at="changed_at",
        version="change_id",
        name="change",
    )
    initial_tiers_df = customers_df.selectExpr(
        "customer_id", "loyalty_tier", "true AS extracted"
    )
    return joined_df.join(initial_tiers_df, "customer_id", "left").selectExpr(
        "transaction_id",
        "customer_id",
        "sold_at",
        "net_amount",
        "if(change IS NULL, loyalty_tier, change.tier) AS loyalty_tier",
        "CASE WHEN change IS NOT NULL THEN 'change' WHEN extracted THEN 'extract' ELSE 'none' END AS tier_source",
    )
