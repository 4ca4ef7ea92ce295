"""Entry points for running data quality checks on an extract directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import (
    constraints,
    gate,
    inputs,
    keys,
    monitoring,
    receipts,
    totals,
)
from tillhouse.sources.extract import Extract


def check_required_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing tables, missing key columns and malformed records in each delivery.

    Any of these makes a delivery unreadable, so its remaining checks are skipped.
    """
    return inputs.validate_required_inputs(Extract(spark, data_dir)["csv_records"])


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys in each delivery.

    Records with a single variant are exact duplicates and can be deduplicated; multiple variants need manual review.
    """
    return keys.find_invalid_primary_keys(Extract(spark, data_dir)["csv_records"])


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered record whose foreign key has no parent.

    The quality gate only counts orphans. This lists them with the key value to look up in the source.
    """
    return keys.find_orphan_records(Extract(spark, data_dir)["csv_records"])


def check_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered line items whose total does not equal quantity times unit price.

    Both sides are rounded to cents, and nulls are treated as 0.
    """
    mismatches_df = totals.find_line_total_mismatches(
        totals.parse_line_amounts(Extract(spark, data_dir)["csv_records"])
    )
    return mismatches_df.select(
        "record_id", "delivery", "expected_total", "actual_total"
    )


def check_mandatory_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in every non-nullable column of each delivery.

    The raw layer accepts these nulls, but the operational database would reject the records.
    """
    return constraints.count_missing_values(Extract(spark, data_dir)["csv_records"])


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the four unique constraints in each delivery.

    Names, email addresses and codes are compared ignoring case and accents.
    """
    return constraints.count_unique_key_violations(
        Extract(spark, data_dir)["csv_records"]
    )


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the ten rules on prices, amounts, quantities and voucher dates in each delivery.

    As with a CHECK constraint, a missing or unparseable value is not a violation.
    """
    return constraints.count_rule_violations(Extract(spark, data_dir)["csv_records"])


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that do not fit their declared type, for every column of each delivery.

    A database would reject or silently truncate these values.
    """
    return constraints.count_domain_violations(Extract(spark, data_dir)["csv_records"])


def check_transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction headers that do not match the sum of their line items.

    Revenue comes from headers and product metrics from line items, so a mismatch makes those reports inconsistent.
    """
    extract = Extract(spark, data_dir)
    return totals.find_transaction_total_mismatches(
        extract["sales_transactions"], extract["sales_items"]
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 28 quality gate checks on each delivery. Use `findings.raise_on_failures` to enforce the report.

    This is a dry run of the load: a delivery that passes has valid keys and line totals.
    """
    return gate.validate_deliveries(Extract(spark, data_dir)["csv_records"])


def strict_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate plus all declared constraint and transaction total checks on each delivery.

    A delivery that passes would also be accepted by the operational database.
    """
    return gate.validate_deliveries(
        Extract(spark, data_dir)["csv_records"], strict=True
    )


def operational_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 28 quality gate checks on the operational tables.

    This is a dry run of the load from the database, with a violation count for each failed check.
    """
    return gate.validate_tables(Extract(spark, data_dir))


def strict_operational_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate plus all declared constraint and transaction total checks on the operational tables.

    Use it on a source whose constraints are declared but not enforced, such as a Parquet extract.
    """
    return gate.validate_tables(Extract(spark, data_dir), strict=True)


def double_entered_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate returns entered under a new id, and flag whether the duplicate refund was paid.

    Each duplicate inflates the return rate, and a processed one may be a double refund.
    """
    return receipts.find_duplicate_returns(Extract(spark, data_dir)["product_returns"])


def double_rung_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions entered under a new id within two minutes.

    They pass the key checks because their ids are distinct, but their revenue is double-counted.
    """
    extract = Extract(spark, data_dir)
    return receipts.find_duplicate_transactions(
        extract["sales_transactions"], extract["sales_items"]
    )


def audit_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns that are inconsistent with the sale they reference.

    Their foreign keys may all exist but refer to unrelated rows, or the quantity returned may exceed the quantity sold.
    """
    extract = Extract(spark, data_dir)
    return receipts.find_inconsistent_returns(
        extract["product_returns"],
        extract["sales_items"],
        extract["sales_transactions"],
    )


def audit_voucher_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redemptions that violate their voucher's terms or do not match the transaction's customer.

    Each row is a discount that was applied incorrectly at the point of sale.
    """
    extract = Extract(spark, data_dir)
    return receipts.find_invalid_redemptions(
        extract["voucher_redemptions"],
        extract["vouchers"],
        extract["sales_transactions"],
    )


def daily_volume_check(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare daily transaction counts with a baseline to detect missed, partial and duplicate loads.

    Row-level checks cannot detect missing rows. Genuine peaks, such as before Christmas, are also flagged. Dates run
    to `as_of`, which defaults to the latest transaction, redemption or return date so that ongoing outages are reported.
    """
    extract = Extract(spark, data_dir)
    return monitoring.check_daily_volume(
        extract["sales_transactions"], as_of or monitoring.get_latest_feed_date(extract)
    )


def late_keyed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions entered a week or more after the sale, as inferred from id order.

    They explain why a closed month's figures changed and show which stores report late.
    """
    return monitoring.find_late_entries(Extract(spark, data_dir)["sales_transactions"])


def stray_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities, tiers, payment methods, reasons and statuses that differ from their most frequent spelling.

    Each variant forms a separate group in any report that does not normalise its labels.
    """
    return monitoring.find_inconsistent_labels(Extract(spark, data_dir))
