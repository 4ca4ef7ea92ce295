"""Schema definitions for the eight operational tables.

This is the single source of truth for reading, cleaning, validation and loading, so new columns
and rules only need to be added here.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum


class Kind(Enum):
    WHOLE = "whole"
    MONEY = "money"
    TEXT = "text"
    DATE = "date"
    TIME = "time"
    BOOLEAN = "boolean"


@dataclass(frozen=True)
class Domain:
    """The allowed values of a column and the Spark type that can represent all of them."""

    kind: Kind
    sql_type: str
    bounds: tuple[int, int] | None = None
    max_length: int | None = None


INT32 = Domain(Kind.WHOLE, "bigint", bounds=(-(2**31), 2**31 - 1))
UINT32 = Domain(Kind.WHOLE, "bigint", bounds=(0, 2**32 - 1))
UINT64 = Domain(Kind.WHOLE, "decimal(20,0)", bounds=(0, 2**64 - 1))
PRICE = Domain(Kind.MONEY, "decimal(12,2)")
AMOUNT = Domain(Kind.MONEY, "decimal(14,2)")
DATE = Domain(Kind.DATE, "date")
TIME = Domain(Kind.TIME, "string")
BOOLEAN = Domain(Kind.BOOLEAN, "boolean")

# Spark types used for the integer domains when reading from Parquet or JDBC.
INTEGER_TYPES = frozenset({"int", "bigint", "decimal(20,0)"})


def text(max_length: int) -> Domain:
    return Domain(Kind.TEXT, "string", max_length=max_length)


@dataclass(frozen=True)
class Field:
    """A column definition. `default` is a SQL literal, used only when an export omits the column."""

    name: str
    domain: Domain
    nullable: bool = False
    default: str | None = None
    table: str = ""

    @property
    def kind(self) -> Kind:
        return self.domain.kind

    @property
    def is_id(self) -> bool:
        return self.name.endswith("_id")


class Table:
    """A table definition. The first field is the primary key.

    `unique` lists the columns of an additional unique constraint. `rules` maps each rule name to a SQL
    predicate that every row must satisfy; as in a CHECK constraint, a null result passes.
    """

    def __init__(
        self,
        name: str,
        *fields: Field,
        unique: tuple[str, ...] = (),
        rules: Mapping[str, str] | None = None,
    ):
        self.name = name
        self.fields = tuple(replace(field, table=name) for field in fields)
        self.columns = tuple(field.name for field in fields)
        self.key = self.columns[0]
        self.unique = unique
        self.rules = dict(rules or {})

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def parents(self) -> list[Table]:
        """The tables this table references. A foreign key has the same name as its parent's primary key."""
        return [table for table in TABLES.values() if table.key in self.columns[1:]]


CATEGORIES = Table(
    "categories",
    Field("category_id", UINT32),
    Field("category_name", text(100)),
    Field("description", text(500), nullable=True),
    unique=("category_name",),
)

PRODUCTS = Table(
    "products",
    Field("product_id", UINT32),
    Field("product_name", text(200)),
    Field("category_id", UINT32),
    Field("unit_price", PRICE),
    Field("cost_price", PRICE),
    Field("stock_quantity", INT32, default="0"),
    Field("is_active", BOOLEAN, default="true"),
    rules={
        "unit_price": "unit_price >= 0",
        "cost_price": "cost_price >= 0",
        "stock_quantity": "stock_quantity >= 0",
    },
)

CUSTOMERS = Table(
    "customers",
    Field("customer_id", UINT32),
    Field("first_name", text(100)),
    Field("last_name", text(100)),
    Field("email", text(255)),
    Field("phone", text(30), nullable=True),
    Field("city", text(100), nullable=True),
    Field("registration_date", DATE),
    Field("loyalty_tier", text(30), nullable=True),
    unique=("email",),
)

TRANSACTIONS = Table(
    "sales_transactions",
    Field("transaction_id", UINT64),
    Field("customer_id", UINT32, nullable=True),
    Field("store_id", UINT32),
    Field("transaction_date", DATE),
    Field("transaction_time", TIME),
    Field("payment_method", text(30)),
    Field("total_amount", AMOUNT),
    Field("discount_amount", AMOUNT, default="0"),
    Field("tax_amount", AMOUNT, default="0"),
    Field("net_amount", AMOUNT),
    rules={
        "amounts": "least(total_amount, discount_amount, tax_amount, net_amount) >= 0"
    },
)

ITEMS = Table(
    "sales_items",
    Field("item_id", UINT64),
    Field("transaction_id", UINT64),
    Field("product_id", UINT32),
    Field("quantity", UINT32),
    Field("unit_price", PRICE),
    Field("line_total", AMOUNT),
    rules={
        "quantity": "quantity > 0",
        "unit_price": "unit_price >= 0",
        "line_total": "line_total >= 0",
    },
)

VOUCHERS = Table(
    "vouchers",
    Field("voucher_id", UINT32),
    Field("voucher_code", text(50)),
    Field("voucher_type", text(20)),
    Field("discount_value", PRICE),
    Field("min_purchase_amount", PRICE, default="0"),
    Field("max_discount_amount", PRICE, nullable=True),
    Field("valid_from", DATE),
    Field("valid_to", DATE),
    Field("is_active", BOOLEAN, default="true"),
    unique=("voucher_code",),
    rules={"dates": "valid_to >= valid_from"},
)

REDEMPTIONS = Table(
    "voucher_redemptions",
    Field("redemption_id", UINT64),
    Field("voucher_id", UINT32),
    Field("transaction_id", UINT64),
    Field("customer_id", UINT32),
    Field("redemption_date", DATE),
    Field("discount_applied", AMOUNT, default="0"),
    unique=("voucher_id", "transaction_id"),
)

RETURNS = Table(
    "product_returns",
    Field("return_id", UINT64),
    Field("transaction_id", UINT64),
    Field("item_id", UINT64),
    Field("customer_id", UINT32),
    Field("product_id", UINT32),
    Field("return_date", DATE),
    Field("return_quantity", UINT32),
    Field("return_reason", text(100)),
    Field("refund_amount", AMOUNT),
    Field("refund_status", text(30)),
    rules={
        "return_quantity": "return_quantity > 0",
        "refund_amount": "refund_amount >= 0",
    },
)

TABLES: dict[str, Table] = {
    table.name: table
    for table in (
        CATEGORIES,
        PRODUCTS,
        CUSTOMERS,
        TRANSACTIONS,
        ITEMS,
        VOUCHERS,
        REDEMPTIONS,
        RETURNS,
    )
}
FIELDS: tuple[Field, ...] = tuple(
    field for table in TABLES.values() for field in table.fields
)


def get_load_order() -> list[list[Table]]:
    """Return the tables grouped by dependency level, with every table's parents in earlier groups."""

    def get_depth(table: Table) -> int:
        return max((get_depth(parent) + 1 for parent in table.parents), default=0)

    levels = sorted({get_depth(table) for table in TABLES.values()})
    return [
        [table for table in TABLES.values() if get_depth(table) == level]
        for level in levels
    ]
