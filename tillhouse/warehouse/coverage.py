"""Join coverage checks for fact rows that dimension joins would silently drop from reports."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_money_to_decimal, zero_if_null, total
from tillhouse.operators.frames import union_all
from tillhouse.warehouse.star import FACT_AMOUNTS


class DimensionJoin(NamedTuple):
    fact: str
    column: str
    dimension: str
    key: str


DIMENSION_JOINS = (
    DimensionJoin("fact_sales", "transaction_date", "dim_date", "calendar_date"),
    DimensionJoin("fact_sales", "store_id", "dim_store", "store_id"),
    DimensionJoin("fact_sales", "customer_id", "dim_customer", "customer_id"),
    DimensionJoin("fact_sales_item", "transaction_date", "dim_date", "calendar_date"),
    DimensionJoin("fact_sales_item", "product_id", "dim_product", "product_id"),
    DimensionJoin("fact_returns", "return_date", "dim_date", "calendar_date"),
    DimensionJoin("fact_returns", "customer_id", "dim_customer", "customer_id"),
    DimensionJoin("fact_returns", "product_id", "dim_product", "product_id"),
)


def dimension_coverage(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and amount that an inner join would drop for each fact and dimension pair.

    The warehouse retains facts with dates outside its calendar, guest customers or unknown
    products, so totals by dimension can be lower than the fact table total.
    """
    return union_all(
        _compute_join_coverage(warehouse, join_spec) for join_spec in DIMENSION_JOINS
    )


def _compute_join_coverage(
    warehouse: Mapping[str, DataFrame], join_spec: DimensionJoin
) -> DataFrame:
    dimension_keys_df = warehouse[join_spec.dimension].select(
        F.col(join_spec.key).alias("known_key")
    )
    is_unmatched = F.col("known_key").isNull()
    return (
        cast_money_to_decimal(warehouse[join_spec.fact])
        .groupBy(join_spec.column)
        .agg(
            F.count("*").alias("rows"),
            F.sum(FACT_AMOUNTS[join_spec.fact]).alias("amount"),
        )
        .join(dimension_keys_df, F.col(join_spec.column) == F.col("known_key"), "left")
        .agg(
            F.lit(join_spec.fact).alias("fact"),
            F.lit(join_spec.dimension).alias("dimension"),
            zero_if_null(F.sum("rows")).alias("row_count"),
            zero_if_null(F.sum(F.when(is_unmatched, F.col("rows")))).alias(
                "unmatched_rows"
            ),
            total(F.when(is_unmatched, F.col("amount"))).alias("unmatched_amount"),
        )
    )
