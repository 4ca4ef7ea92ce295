"""The reporting star schema: four dimensions and three facts, joined on source ids.

Ids and amounts keep their input types, so these functions work on both the raw layer and the
operational tables. `per` lists the columns, such as `delivery`, that scope the ids.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import filter_by_min_max
from tillhouse.period import CALENDAR, Period
from tillhouse.schema import CUSTOMERS, TRANSACTIONS
from tillhouse.warehouse.calendar import build_calendar

DIMENSIONS = ("dim_date", "dim_store", "dim_customer", "dim_product")
FACTS = ("fact_sales", "fact_sales_item", "fact_returns")
# The amount column used to audit each fact table.
FACT_AMOUNTS = {
    "fact_sales": "net_amount",
    "fact_sales_item": "line_total",
    "fact_returns": "refund_amount",
}


def dim_date(spark: SparkSession, date_range: Period = CALENDAR) -> DataFrame:
    return build_calendar(spark, date_range).selectExpr(
        "date_key",
        "full_date AS calendar_date",
        "day_of_week",
        "day_name",
        "day_of_month",
        "week_of_year",
        "month",
        "month_name",
        "quarter",
        "year",
    )


def dim_store(transactions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the distinct non-null store ids on receipts, since there is no source table for stores."""
    return (
        transactions.select(*per, "store_id").filter("store_id IS NOT NULL").distinct()
    )


def dim_customer(customers: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    return customers.select(*per, *CUSTOMERS.columns)


def with_category_name(
    df: DataFrame, categories: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Add `category_name` right after `category_id`; it is null for an unknown category."""
    insert_index = df.columns.index("category_id") + 1
    joined_df = df.join(
        categories.select(*per, "category_id", "category_name"),
        [*per, "category_id"],
        "left",
    )
    return joined_df.select(
        *df.columns[:insert_index], "category_name", *df.columns[insert_index:]
    )


def dim_product(
    products: DataFrame, categories: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    attributes = products.select(
        *per, "product_id", "product_name", "category_id", "unit_price"
    )
    return with_category_name(attributes, categories, per)


def fact_sales(transactions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    return with_gross_amount(transactions.select(*per, *TRANSACTIONS.columns))


def with_gross_amount(receipts: DataFrame) -> DataFrame:
    """Rename `total_amount` to its warehouse name, `gross_amount`, in receipts or their change log."""
    return receipts.withColumnRenamed("total_amount", "gross_amount")


def fact_sales_item(
    items: DataFrame, transactions: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return line items with their sale date, dropping those with no matching receipt."""
    join_keys = [*per, "transaction_id"]
    return items.join(
        transactions.select(*join_keys, "transaction_date"), join_keys
    ).select(
        *per,
        "item_id",
        "transaction_id",
        "product_id",
        "transaction_date",
        "quantity",
        "unit_price",
        "line_total",
    )


def fact_returns(returns: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    id_columns = ("return_id", "transaction_id", "item_id", "customer_id", "product_id")
    detail_columns = (
        "return_date",
        "return_quantity",
        "refund_amount",
        "return_reason",
        "refund_status",
    )
    return returns.select(*per, *id_columns, *detail_columns)


def filter_sales_by_period(
    source: Mapping[str, DataFrame], period: Period
) -> Mapping[str, DataFrame]:
    """Return the source tables with receipts filtered to `period`, for reports that do not read stored facts.

    Line items have no date column. Receipt ids roughly increase with date, so filtering on the period's
    min and max id avoids reading and shuffling most other line items. The downstream join drops the rest.
    """
    receipts = source["sales_transactions"].filter(period.holds("transaction_date"))
    line_items = filter_by_min_max(source["sales_items"], receipts, "transaction_id")
    return ChainMap({"sales_transactions": receipts, "sales_items": line_items}, source)


class StarSchema(Mapping[str, DataFrame]):
    """The seven star schema tables as queries over `source`, planned on access. `dim_date` covers `date_range`."""

    def __init__(
        self,
        spark: SparkSession,
        source: Mapping[str, DataFrame],
        per: Sequence[str] = (),
        date_range: Period = CALENDAR,
    ):
        self._plans = {
            "dim_date": lambda: dim_date(spark, date_range),
            "dim_store": lambda: dim_store(source["sales_transactions"], per),
            "dim_customer": lambda: dim_customer(source["customers"], per),
            "dim_product": lambda: dim_product(
                source["products"], source["categories"], per
            ),
            "fact_sales": lambda: fact_sales(source["sales_transactions"], per),
            "fact_sales_item": lambda: fact_sales_item(
                source["sales_items"], source["sales_transactions"], per
            ),
            "fact_returns": lambda: fact_returns(source["product_returns"], per),
        }

    def __getitem__(self, name: str) -> DataFrame:
        return self._plans[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._plans)

    def __len__(self) -> int:
        return len(self._plans)
