"""Cleaning queries for the CSV deliveries in an extract folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cleaning import audits
from tillhouse.cleaning.tables import clean_records
from tillhouse.schema import CUSTOMERS, PRODUCTS, TRANSACTIONS
from tillhouse.sources.extract import Extract


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records with canonical IDs, numeric phone numbers and parsed dates.

    All records are retained, including duplicates, so that the quality gate can validate them.
    """
    return clean_records(Extract(spark, data_dir)["csv_records"], CUSTOMERS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product records with string IDs, floating-point prices, integer stock and a boolean flag.

    Unparseable values become null. Negative prices are retained for the value rules to detect.
    """
    return clean_records(Extract(spark, data_dir)["csv_records"], PRODUCTS)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction headers in raw-layer types, normalizing IDs that were exported as floats.

    When a guest's ID is missing, export tools often write the whole column as floats such as 7.0, which
    would match no customer.
    """
    return clean_records(Extract(spark, data_dir)["csv_records"], TRANSACTIONS)


def audit_id_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ID column's mode and how many IDs normalization rewrites, merges or sets to null.

    A foreign key coerced to null passes the quality gate undetected, so only this audit reports it.
    """
    return audits.id_normalization(Extract(spark, data_dir)["csv_records"])


def audit_coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the date, numeric, boolean and phone values that cleaning coerces to null, by column.

    Cleaning never fails, so only this audit reveals export format changes. Use `first_lost_record` to investigate.
    """
    return audits.coercion_losses(Extract(spark, data_dir)["csv_records"])


def apply_column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply schema defaults to missing columns, preserving explicit nulls.

    The result distinguishes a zero reported by a retail chain from a default for a column it does not export.
    """
    return audits.defaulted_values(Extract(spark, data_dir)["csv_records"])
