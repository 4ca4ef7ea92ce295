"""Queries that build and maintain individual warehouse tables from an extract folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cleaning.tables import clean_table, conform_raw
from tillhouse.schema import CUSTOMERS, ITEMS, PRODUCTS, RETURNS, TRANSACTIONS
from tillhouse.scratch import create_scratch_folder
from tillhouse.sources.extract import Extract
from tillhouse.sources.layer import Layer
from tillhouse.sources.stored import StoredTable
from tillhouse.warehouse import coverage, customers, erasure, keyed, restatements, star
from tillhouse.warehouse.calendar import build_covering_calendar
from tillhouse.warehouse.dated import DatedTable, with_merge_metadata
from tillhouse.warehouse.lines import CurrentLines


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with Sunday-based weeks, covering every sale and return date.

    It always includes 2023 and 2024, and extends in either direction so that joins to it drop no fact rows.
    """
    extract = Extract(spark, data_dir)
    sale_dates = extract["sales_transactions"].select("transaction_date")
    return build_covering_calendar(
        sale_dates.union(extract["product_returns"].select("return_date"))
    )


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting store dimension from the distinct store ids on receipts.

    There is no source table for stores, so a store appears only once it has a receipt.
    """
    return conform_raw(
        star.dim_store(Extract(spark, data_dir)["sales_transactions"]), TRANSACTIONS
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting customer dimension from the cleaned customers.

    It keeps no history; see `customer_tier_history` for that.
    """
    return star.dim_customer(
        clean_table(Extract(spark, data_dir)["customers"], CUSTOMERS)
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting product dimension, including category names.

    Products with an unknown category are kept with a null category name, so their sales are still counted.
    """
    extract = Extract(spark, data_dir)
    return conform_raw(
        star.dim_product(extract["products"], extract["categories"]), PRODUCTS
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting sales fact, with one row per receipt.

    The total before discount and tax is named `gross_amount` here; revenue is `net_amount`.
    """
    return star.fact_sales(
        conform_raw(Extract(spark, data_dir)["sales_transactions"], TRANSACTIONS)
    )


def fact_sales_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting line item fact, including the sale date.

    The date is denormalized so product reports need no join to receipts. Orphaned line items are dropped.
    """
    extract = Extract(spark, data_dir)
    return conform_raw(
        star.fact_sales_item(extract["sales_items"], extract["sales_transactions"]),
        ITEMS,
    )


def fact_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting returns fact.

    Every status is kept, because reports count all returned units but only paid refunds.
    """
    return star.fact_returns(
        conform_raw(Extract(spark, data_dir)["product_returns"], RETURNS)
    )


def dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and amount that an inner join to each dimension would drop from each fact.

    This explains why totals by week, customer or category fall short of the overall total.
    """
    return coverage.dimension_coverage(star.StarSchema(spark, Extract(spark, data_dir)))


def keyed_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension with surrogate keys.

    Stores are derived from receipts, so name, city and active flag are null.
    """
    return keyed.dim_store(Extract(spark, data_dir)["sales_transactions"])


def keyed_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension with surrogate keys, clustered by tier and city, and read it back.

    Keys are assigned in id order, so a rebuild from the same customers gives the same keys.
    """
    table = StoredTable(
        create_scratch_folder(spark, "dim_customer"),
        cluster_by=customers.CLUSTER_COLUMNS,
    )
    table.replace(keyed.dim_customer(Extract(spark, data_dir)["customers"]))
    return table.read()


def keyed_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with surrogate keys and category names.

    Unlike the reporting dimension, it includes the cost price and the active flag.
    """
    extract = Extract(spark, data_dir)
    return keyed.dim_product(extract["products"], extract["categories"])


def keyed_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact with dimension keys, a timestamp and a line item count.

    Receipts from guests and unknown customers are kept with a null customer key.
    """
    extract = Extract(spark, data_dir)
    key_lookups = keyed.build_dimension_keys(extract, "store", "customer")
    return keyed.fact_sales(
        extract["sales_transactions"], extract["sales_items"], key_lookups
    )


def keyed_fact_sales_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line item fact with the product key and the receipt's dimension keys.

    This allows slicing by store or customer without joining the sales fact. Line items with an unknown
    receipt or product are dropped.
    """
    extract = Extract(spark, data_dir)
    key_lookups = keyed.build_dimension_keys(extract, "store", "customer", "product")
    return keyed.fact_sales_item(
        extract["sales_items"], extract["sales_transactions"], key_lookups
    )


def keyed_fact_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the returns fact with date, customer and product keys.

    Keys come from the return itself, even if they differ from the sale's. Returns of unknown products are dropped.
    """
    extract = Extract(spark, data_dir)
    return keyed.fact_returns(
        extract["product_returns"],
        keyed.build_dimension_keys(extract, "customer", "product"),
    )


def merge_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, corrected and voided receipts into the stored sales fact and return the result.

    The merge is idempotent and rewrites only the affected partitions.
    """
    extract = Extract(spark, data_dir)
    fact = DatedTable(
        create_scratch_folder(spark, "fact_sales"), "transaction_date", "transaction_id"
    )
    fact.create(with_merge_metadata(star.fact_sales(extract["sales_transactions"])))
    fact.merge(star.with_gross_amount(extract["transaction_changes"]))
    return fact.read()


def cascade_receipt_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade receipt corrections and voids to the stored line item fact and return the result.

    This keeps product reports consistent with the merged sales fact without rebuilding the largest table.
    """
    extract = Extract(spark, data_dir)
    line_fact = CurrentLines(create_scratch_folder(spark, "fact_sales_item"))
    line_fact.create(extract["sales_items"], extract["sales_transactions"])
    line_fact.follow(extract["transaction_changes"], extract["sales_items"])
    return line_fact.read()


def merge_fact_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the returns change log into the stored fact and report each return's outcome and processed refund delta.

    The sum of `processed_delta` is the adjustment finance has to book for the change log.
    """
    extract = Extract(spark, data_dir)
    fact = DatedTable(
        create_scratch_folder(spark, "fact_returns"), "return_date", "return_id"
    )
    fact.create(with_merge_metadata(star.fact_returns(extract["product_returns"])))
    return restatements.merge_returns(fact, extract["return_changes"])


def incremental_sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly sales totals before and after applying the change log.

    Only changed receipts are re-aggregated. The difference shows how much each month was restated.
    """
    extract = Extract(spark, data_dir)
    folder = create_scratch_folder(spark, "monthly_sales")
    totals = restatements.monthly_sales_totals(
        folder, star.fact_sales(extract["sales_transactions"])
    )
    totals.apply(star.with_gross_amount(extract["transaction_changes"]))
    return restatements.restated_months(totals)


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change log into the stored customer dimension and return the result.

    Existing surrogate keys are preserved because facts reference them. New customers get higher keys,
    and closed accounts are soft-deleted.
    """
    extract = Extract(spark, data_dir)
    dimension = customers.CustomerDimension(
        create_scratch_folder(spark, "dim_customer")
    )
    dimension.create(extract["customers"])
    dimension.upsert(extract["customer_changes"])
    return dimension.read()


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables and change logs that hold customer ids, erase closed accounts and audit the result.

    Their sales, redemptions and refunds are kept with a null customer id, as for guests, so totals are unchanged.
    """
    extract = Extract(spark, data_dir)
    layer = Layer.scratch(spark, "personal")
    layer.replace_all(
        {table_name: extract[table_name] for table_name in erasure.PERSONAL_TABLES}
    )
    return erasure.audit_erasure(layer, erasure.erase_closed_accounts(layer))


def customer_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each customer's tier and city, and read it back.

    This lets past sales be reported under the tier in effect at the time rather than the current tier.
    """
    extract = Extract(spark, data_dir)
    table = StoredTable(create_scratch_folder(spark, "customer_history"))
    table.replace(
        customers.build_tier_history(extract["customers"], extract["customer_changes"])
    )
    return table.read()


def late_sales_tier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale in the change log with its customer's loyalty tier as of the time of sale.

    A late-arriving or corrected receipt would otherwise be attributed to the customer's current tier.
    """
    extract = Extract(spark, data_dir)
    return customers.lookup_tier_at_sale(
        extract["transaction_changes"],
        extract["customer_changes"],
        extract["customers"],
    )
