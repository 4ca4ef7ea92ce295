"""Factories for synthetic rows of the operational tables and their change logs, with defaults for fields a test omits."""

from __future__ import annotations


def product_row(product_id: int, category: int = 1) -> tuple:
    return product_id, f"Product {product_id}", category, 2, 1, 10, True


def customer_row(
    customer_id: int,
    tier: str | None = "Basic",
    email: str = "none",
    phone: str | None = None,
) -> tuple:
    return customer_id, "First", "Last", email, phone, "Town", "2023-01-01", tier


def receipt_row(
    receipt_id: int,
    sale_date: str | None,
    amount: float = 10,
    store: int = 1,
    buyer: int | None = None,
) -> tuple:
    return receipt_id, buyer, store, sale_date, "12:00:00", "Cash", amount, 0, 0, amount


def line_item_row(
    item_id: int, receipt_id: int, product_id: int, quantity: int = 1, price: float = 2
) -> tuple:
    return item_id, receipt_id, product_id, quantity, price, quantity * price


def refund_row(
    return_id: int,
    product_id: int,
    return_date: str,
    quantity: int = 1,
    amount: float = 2,
    status: str = "Open",
) -> tuple:
    return (
        return_id,
        1,
        1,
        1,
        product_id,
        return_date,
        quantity,
        "Faulty",
        amount,
        status,
    )


def upsert_row(change_id: int, row: tuple) -> tuple:
    return change_id, "2025-02-01 10:00:00", False, *row


def delete_row(change_id: int, row: tuple) -> tuple:
    return change_id, "2025-02-01 10:00:00", True, row[0], *[None] * (len(row) - 1)
