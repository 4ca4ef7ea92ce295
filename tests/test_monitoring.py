"""Tests for data quality monitors and audits, using handwritten rows and manually computed expected results."""

from __future__ import annotations

from datetime import date, timedelta

from tests.rows import customer_row, line_item_row, product_row, receipt_row, refund_row
from tests.support import make_df, collect_sorted, write_extract
from tillhouse.analytics import growth
from tillhouse.quality import monitoring, queries, receipts
from tillhouse.warehouse import queries as warehouse

MONDAY = date(2024, 1, 1)


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def make_receipts(spark, day_offsets):
    return make_df(
        spark,
        "sales_transactions",
        [receipt_row(key, day(offset)) for key, offset in enumerate(day_offsets)],
    )


def collect_anomalies(volumes_df) -> list[tuple]:
    return collect_sorted(volumes_df.filter("status != 'ok'"), "day", "status")


def test_long_outage_does_not_shift_volume_baseline(spark):
    day_offsets = [offset for offset in range(200) if not 60 <= offset < 116] * 3
    volumes_df = monitoring.check_daily_volume(
        make_receipts(spark, [*day_offsets, *[150] * 4, 200])
    )
    outage = [(day(offset), "missing") for offset in range(60, 116)]
    assert collect_anomalies(volumes_df) == [
        *outage,
        (day(150), "high"),
        (day(200), "low"),
    ]


def test_ongoing_outage_is_flagged_through_last_business_day(spark, tmp_path):
    weekday_sales = [
        receipt_row(offset, day(offset)) for offset in range(14) if offset % 7 < 5
    ]
    data_dir = write_extract(
        tmp_path,
        {
            "sales_transactions": weekday_sales,
            "product_returns": [refund_row(1, 1, day(15))],
        },
    )
    assert collect_anomalies(queries.daily_volume_check(spark, data_dir)) == [
        (day(14), "missing"),
        (day(15), "missing"),
    ]
    assert (
        len(
            collect_anomalies(
                queries.daily_volume_check(spark, data_dir, as_of=day(27))
            )
        )
        == 10
    )
    assert queries.daily_volume_check(spark, data_dir, as_of=day(5)).count() == 6


def test_detects_consecutive_late_entries_without_false_positives_from_future_date(
    spark,
):
    day_offsets = (
        [50] * 30 + [20, 20, 20] + [50] * 15 + [44, 43] + [50] * 15 + [400, 50]
    )
    late_df = monitoring.find_late_entries(make_receipts(spark, day_offsets))
    assert collect_sorted(late_df, "transaction_id", "days_late") == [
        (30, 30),
        (31, 30),
        (32, 30),
        (49, 7),
    ]


def test_detects_late_entry_in_last_row(spark):
    late_df = monitoring.find_late_entries(make_receipts(spark, [50] * 12 + [10]))
    assert collect_sorted(late_df, "transaction_id", "days_late") == [(12, 40)]


def test_duplicate_return_is_marked_processed_despite_status_whitespace(spark):
    returns = [
        refund_row(key, 1, MONDAY, status=status)
        for key, status in enumerate(["Open", "Processed\r", "Declined"])
    ]
    duplicates_df = receipts.find_duplicate_returns(
        make_df(
            spark, "product_returns", [*returns, refund_row(9, 1, MONDAY, quantity=2)]
        )
    )
    assert collect_sorted(
        duplicates_df, "return_id", "first_return_id", "is_processed"
    ) == [(1, 0, True), (2, 0, False)]


def test_most_frequent_spelling_is_canonical(spark, tmp_path):
    tiers = ["Plus", "Plus", " plus", "PLUS\r", "Gold", "gold", "Basic", None]
    data_dir = write_extract(
        tmp_path, {"customers": [customer_row(*row) for row in enumerate(tiers)]}
    )
    assert collect_sorted(
        queries.stray_label_spellings(spark, data_dir),
        "spelling",
        "usual_spelling",
        "row_count",
    ) == [
        (" plus", "Plus", 1),
        ("PLUS\r", "Plus", 1),
        ("gold", "Gold", 1),
    ]


def test_returns_audit_flags_each_type_of_mismatch_with_original_sale(spark, tmp_path):
    def make_return(
        return_id,
        transaction_id=1,
        item_id=1,
        customer_id=1,
        product_id=1,
        day_offset=5,
        quantity=1,
        amount=2,
    ):
        return (
            return_id,
            transaction_id,
            item_id,
            customer_id,
            product_id,
            day(day_offset),
            quantity,
            "Faulty",
            amount,
            "Open",
        )

    returns = [
        make_return(1),
        make_return(2, transaction_id=2, customer_id=2),
        make_return(3, product_id=2, amount=2.01),
        make_return(4, day_offset=4),
        make_return(5, item_id=9),
    ]
    tables = {
        "sales_transactions": [receipt_row(1, day(5), buyer=1)],
        "sales_items": [line_item_row(1, 1, 1, quantity=4)],
        "product_returns": [*returns, make_return(0, day_offset=6)],
    }
    assert collect_sorted(
        queries.audit_returns(spark, write_extract(tmp_path, tables)),
        "return_id",
        "problem",
    ) == [
        (0, "over_returned"),
        (2, "wrong_customer"),
        (2, "wrong_transaction"),
        (3, "over_refunded"),
        (3, "wrong_product"),
        (4, "before_sale"),
        (5, "unknown_sale"),
    ]


def test_redemption_audit_treats_limits_as_inclusive(spark, tmp_path):
    tables = {
        "vouchers": [(1, "TEN", "Amount", 10, 50, 10, day(0), day(9), False)],
        "sales_transactions": [
            receipt_row(1, day(9), 50),
            receipt_row(2, day(10), 49.99, buyer=7),
        ],
        "voucher_redemptions": [
            (1, 1, 1, 3, day(9), 10),
            (2, 1, 2, 3, day(10), 10.01),
            (3, 2, 2, 3, day(0), 1),
        ],
    }
    violations_df = queries.audit_voucher_redemptions(
        spark, write_extract(tmp_path, tables)
    )
    problems = ["above_cap", "below_minimum", "outside_validity", "wrong_customer"]
    assert collect_sorted(violations_df, "redemption_id", "problem") == [
        *((2, name) for name in problems),
        (3, "unknown_reference"),
    ]


def test_store_closures_distinguish_unexplained_gaps_from_recorded_shutdowns(spark):
    sales_days = {1: [0, 15, 29, 40], 2: [0, 1], 3: [0, 20, 30, 40]}
    sales = [
        receipt_row(10 * offset + store, day(offset), store=store)
        for store in sales_days
        for offset in sales_days[store]
    ]
    stores = [
        (1, "Shut for a while", None, day(-9), None),
        (2, "Closed", None, day(-9), day(3)),
    ]
    shutdowns = [
        (1, 1, day(2), day(9), None),
        (2, 1, day(8), day(11), None),
        (3, 1, day(14), day(13), None),
    ]
    tables = make_df(spark, "sales_transactions", sales), make_df(
        spark, "stores", stores
    )
    closures_df = growth.store_closures(
        *tables, make_df(spark, "store_shutdowns", shutdowns)
    )
    assert collect_sorted(
        closures_df,
        "store_id",
        "closed_from",
        "closed_days",
        "reopened",
        "unexplained_days",
    ) == [
        (1, day(1), 14, True, 4),
        (2, day(2), 39, False, 2),
        (3, day(1), 19, True, None),
    ]


def test_dimension_coverage_reports_unmatched_rows_and_amounts(spark, tmp_path):
    sales = [
        receipt_row(1, "2022-12-31", 5, buyer=1),
        receipt_row(2, MONDAY, 7),
        receipt_row(3, MONDAY, buyer=9),
    ]
    tables = {
        "customers": [customer_row(1)],
        "products": [product_row(1)],
        "sales_transactions": sales,
        "sales_items": [line_item_row(1, 1, 1), line_item_row(2, 2, 8, quantity=3)],
    }
    unmatched_df = warehouse.dimension_coverage(
        spark, write_extract(tmp_path, tables)
    ).filter("unmatched_rows > 0")
    assert collect_sorted(unmatched_df) == [
        ("fact_sales", "dim_customer", 3, 2, 17),
        ("fact_sales", "dim_date", 3, 1, 5),
        ("fact_sales_item", "dim_date", 2, 1, 2),
        ("fact_sales_item", "dim_product", 2, 1, 6),
    ]
