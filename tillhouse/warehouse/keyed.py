"""The keyed star schema: dimensions with surrogate keys, and facts that reference them.

Surrogate keys are assigned sequentially from 1 in source id order, so they do not depend on input
order or partitioning. Facts use their source id as their key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.functions import values
from tillhouse.functions.calendar import date_key, combine_date_time
from tillhouse.operators.frames import explode_variants, union_all
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import add_surrogate_keys
from tillhouse.quality.findings import Check, raise_on_failures
from tillhouse.schema import (
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    PRODUCTS,
    RETURNS,
    TRANSACTIONS,
    Kind,
    Table,
)
from tillhouse.warehouse import star

SOURCE_TABLES = (CATEGORIES, PRODUCTS, CUSTOMERS, TRANSACTIONS, ITEMS, RETURNS)


def load_raw_sources(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Load the raw source tables, casting ids to bigint so they sort numerically, and amounts to decimal.

    Raises `QualityError` if an id is not a 64-bit integer or an amount overflows its declared type.
    """
    typed_tables, findings = {}, []
    for table in SOURCE_TABLES:
        df, casts = raw[table.name].select(*table.columns), _id_and_money_casts(table)
        typed_tables[table.name] = df.withColumns(
            {name: F.expr(sql) for name, sql in casts.items()}
        )
        failure_counts = df.selectExpr(
            *(f"count({name}) - count({sql}) AS {name}" for name, sql in casts.items())
        )
        findings.append(
            explode_variants(
                failure_counts,
                [],
                (Check("domain", table.name, name).finding(name) for name in casts),
            )
        )
    raise_on_failures(union_all(findings))
    return typed_tables


def _id_and_money_casts(table: Table) -> dict[str, str]:
    id_casts = {
        field.name: f"try_cast({values.whole_text(field.name)} AS bigint)"
        for field in table.fields
        if field.is_id
    }
    money_fields = (field for field in table.fields if field.kind is Kind.MONEY)
    return id_casts | {
        field.name: f"try_cast({field.name} AS {field.domain.sql_type})"
        for field in money_fields
    }


def dim_store(transactions: DataFrame) -> DataFrame:
    """Build the store dimension. Name, city and active flag have no source yet and are null."""
    return add_surrogate_keys(
        star.dim_store(transactions), "store_id", "store_key"
    ).selectExpr(
        "*",
        "string(NULL) AS store_name",
        "string(NULL) AS city",
        "boolean(NULL) AS is_active",
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    return add_surrogate_keys(
        star.dim_customer(customers), "customer_id", "customer_key"
    )


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    attributes = products.select(
        "product_id",
        "product_name",
        "category_id",
        "unit_price",
        "cost_price",
        "is_active",
    )
    return star.with_category_name(
        add_surrogate_keys(attributes, "product_id", "product_key"), categories
    )


def build_dimension_keys(
    source: Mapping[str, DataFrame], *entities: str
) -> dict[str, DataFrame]:
    """Build surrogate key lookups for any of `store`, `customer` and `product`, to load a single fact table.

    The lookups are materialized like the full dimensions, so only joins to large ones shuffle the fact.
    """
    table_by_entity = {
        "store": "sales_transactions",
        "customer": "customers",
        "product": "products",
    }
    source_ids = {
        entity: source[table_by_entity[entity]].select(f"{entity}_id")
        for entity in entities
    }

    def build_key_lookup(entity: str) -> DataFrame:
        distinct_ids = (
            star.dim_store(source_ids[entity])
            if entity == "store"
            else source_ids[entity]
        )
        return add_surrogate_keys(distinct_ids, f"{entity}_id", f"{entity}_key")

    key_lookups = map_concurrently(
        source_ids[entities[0]].sparkSession, build_key_lookup, entities
    )
    return {f"dim_{entity}": df for entity, df in zip(entities, key_lookups)}


def _with_dimension_key(
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    entity: str,
    how: str,
    row_id: str = "transaction_id",
) -> DataFrame:
    key_lookup = dimensions[f"dim_{entity}"].select(f"{entity}_id", f"{entity}_key")
    return join_dimension(df, key_lookup, f"{entity}_id", how, spread_by=row_id)


def fact_sales(
    transactions: DataFrame, items: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one row per receipt with its line item count. Guests and unknown customers get a null customer key."""
    receipts = transactions.join(
        items.groupBy("transaction_id").count(), "transaction_id", "left"
    )
    receipts = _with_dimension_key(
        _with_dimension_key(receipts, dimensions, "customer", "left"),
        dimensions,
        "store",
        "left",
    )
    return receipts.select(
        F.col("transaction_id").alias("sales_key"),
        "transaction_id",
        date_key("transaction_date").alias("date_key"),
        "store_key",
        "customer_key",
        "transaction_date",
        combine_date_time("transaction_date", "transaction_time").alias(
            "transaction_ts"
        ),
        "payment_method",
        F.col("total_amount").alias("gross_amount"),
        "discount_amount",
        "tax_amount",
        "net_amount",
        F.expr("coalesce(count, 0) AS item_count"),
    )


def fact_sales_item(
    items: DataFrame, transactions: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one row per line item with a known receipt and product. Store and customer are looked up once per receipt."""
    receipts = _with_dimension_key(
        _with_dimension_key(transactions, dimensions, "customer", "left"),
        dimensions,
        "store",
        "left",
    )
    line_items = _with_dimension_key(items, dimensions, "product", "inner", "item_id")
    return line_items.join(receipts, "transaction_id").select(
        F.col("item_id").alias("sales_item_key"),
        "item_id",
        "transaction_id",
        date_key("transaction_date").alias("date_key"),
        "store_key",
        "customer_key",
        "product_key",
        "transaction_date",
        "quantity",
        "unit_price",
        "line_total",
    )


def fact_returns(returns: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row per return with a known product, using the return's own date, customer and product keys."""
    returns = _with_dimension_key(returns, dimensions, "customer", "left", "return_id")
    return _with_dimension_key(
        returns, dimensions, "product", "inner", "return_id"
    ).select(
        F.col("return_id").alias("return_key"),
        "return_id",
        "transaction_id",
        "item_id",
        date_key("return_date").alias("date_key"),
        "customer_key",
        "product_key",
        "return_date",
        "return_quantity",
        "return_reason",
        "refund_amount",
        "refund_status",
    )
