"""Entry points that run the analytics queries against an extract directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    customers,
    estimates,
    growth,
    procedures,
    products,
    returns,
    sales,
    vouchers,
)
from tillhouse.period import CALENDAR, REPORT_YEAR, Period
from tillhouse.sources.extract import Extract
from tillhouse.sources.layer import Layer
from tillhouse.warehouse.star import StarSchema, filter_sales_by_period


def _load_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    return StarSchema(spark, Extract(spark, data_dir))


def sales_metrics(
    spark: SparkSession, data_dir: str, period: Period = CALENDAR
) -> DataFrame:
    """Return a period's monthly sales with month-over-month and year-over-year change, via the SQL table function.

    Revenue is net of discounts and includes tax. The comparisons use row offsets, so a month without sales shifts
    them.
    """
    return procedures.call(
        spark, _load_star_schema(spark, data_dir), "sales_metrics", period
    )


def returns_analysis(
    spark: SparkSession, data_dir: str, period: Period = REPORT_YEAR
) -> DataFrame:
    """Compute a period's return rate and processed refunds by category, via the SQL table function.

    Shows where returns cost the most. Sales and returns are filtered by their own dates, so a rate can exceed 100%.
    """
    star = StarSchema(spark, filter_sales_by_period(Extract(spark, data_dir), period))
    return procedures.call(spark, star, "returns_analysis", period)


def store_sales_metrics(
    spark: SparkSession, data_dir: str, period: Period = CALENDAR
) -> DataFrame:
    """Return monthly revenue per store for a period, with month-over-month and year-over-year change.

    Shows which stores drive a change in the chain-wide totals.
    """
    metrics = sales.sales_metrics(
        _load_star_schema(spark, data_dir)["fact_sales"], period, per=["store_id"]
    )
    return metrics.drop("gross_sales", "discounts", "tax_amount")


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, discounts and customers by month, store and payment method, with all subtotals.

    Distinct customer counts are not additive, so a pivot table needs every level precomputed.
    """
    return sales.subtotals(_load_star_schema(spark, data_dir)["fact_sales"])


def weekly_sales_by_tier_and_city(
    spark: SparkSession, data_dir: str, period: Period = CALENDAR
) -> DataFrame:
    """Return weekly and weekend revenue for a period by loyalty tier and city.

    Labels are normalized first. Guests are grouped under `unknown`, so the rows sum to total revenue.
    """
    star = _load_star_schema(spark, data_dir)
    return sales.weekly_by_tier_and_city(
        star["fact_sales"], star["dim_customer"], period
    )


def daily_store_revenue_trend(
    spark: SparkSession, data_dir: str, period: Period = CALENDAR
) -> DataFrame:
    """Return a gap-filled daily revenue series per store for a period, with trailing-week and year-to-date sums.

    Days without sales are filled with 0 so that charts and rolling sums do not skip them.
    """
    return sales.daily_store_trend(
        _load_star_schema(spark, data_dir)["fact_sales"], period
    )


def like_for_like_sales(
    spark: SparkSession, data_dir: str, period: Period = REPORT_YEAR
) -> DataFrame:
    """Return a period's monthly year-over-year growth for all stores and for those with sales in both months.

    The like-for-like figure excludes the effect of openings and closures.
    """
    return growth.like_for_like(
        _load_star_schema(spark, data_dir)["fact_sales"], period
    )


def store_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of two weeks or more in which a store reported no transactions.

    Both closures and data feed outages distort a store's comparisons. The store master distinguishes the two.
    """
    extract = Extract(spark, data_dir)
    return growth.store_closures(
        extract["sales_transactions"], extract["stores"], extract["store_shutdowns"]
    )


def category_revenue_bridge(
    spark: SparkSession, data_dir: str, period: Period = REPORT_YEAR
) -> DataFrame:
    """Decompose each category's year-over-year change in gross sales into price, volume and assortment effects.

    The four components sum to the total change and separate higher prices from higher volume.
    """
    star = _load_star_schema(spark, data_dir)
    return growth.revenue_bridge(
        star["fact_sales_item"], star["dim_product"], period.year_before(), period
    )


def product_activity(
    spark: SparkSession, data_dir: str, period: Period = REPORT_YEAR
) -> DataFrame:
    """Compute a period's sales, returns and processed refunds per product, as a drill-down of `returns_analysis`.

    Products with no activity appear with zeros. Use it to find the products driving a category's return rate.
    """
    source = filter_sales_by_period(Extract(spark, data_dir), period)
    star = StarSchema(spark, source)
    product_categories = source["products"].select("product_id", "category_id")
    return returns.product_activity(
        product_categories, star["fact_sales_item"], star["fact_returns"], period
    )


def returned_share(
    spark: SparkSession, data_dir: str, period: Period = REPORT_YEAR
) -> DataFrame:
    """Compute each category's share of the units returned in a period, as pie chart slices.

    Slices follow the sort order of the returns report and include their start and end percentages.
    """
    star = _load_star_schema(spark, data_dir)
    return returns.returned_share(
        returns.returned_by_category(star["fact_returns"], star["dim_product"], period)
    )


def return_rate_by_sale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate and the units returned within 30 days, by sale month and category.

    Unlike `returns_analysis`, this attributes a January return of a December purchase to December.
    """
    extract = Extract(spark, data_dir)
    line_items = StarSchema(spark, extract)["fact_sales_item"]
    return returns.rate_by_sale_month(
        line_items, extract["products"], extract["product_returns"]
    )


def return_reasons_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns by category and reason, including refunds missed due to a whitespace-padded status.

    The returns report matches `processed` without trimming, so it understates refunds by `missed_refunds`.
    """
    extract = Extract(spark, data_dir)
    return returns.reasons_by_category(extract["product_returns"], extract["products"])


def unpaid_refund_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unpaid refund claims by status and age.

    Old open claims indicate outstanding liabilities and customers still awaiting a refund.
    """
    return returns.unpaid_by_age(Extract(spark, data_dir)["product_returns"])


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gross margin by category, net of discounts.

    Transaction discounts are allocated to line items pro rata by value. Tax and returns are excluded.
    """
    extract = Extract(spark, data_dir)
    return products.category_margin(
        extract["sales_items"],
        extract["sales_transactions"],
        extract["products"],
        extract["categories"],
    )


def top_products_by_store(
    spark: SparkSession, data_dir: str, period: Period = REPORT_YEAR
) -> DataFrame:
    """Return each store's top ten products by gross sales in a period.

    Shows which products a store must keep in stock. Returns are not deducted.
    """
    source = filter_sales_by_period(Extract(spark, data_dir), period)
    return products.top_by_store(
        source["sales_items"], source["sales_transactions"], source["products"]
    )


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by gross sales, with cumulative shares.

    Apply a cumulative share threshold to separate the core assortment from the long tail.
    """
    return products.revenue_share(Extract(spark, data_dir)["sales_items"])


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock cover for each active product from its net units sold in the last 90 days.

    A low value signals a need to reorder. The value is null when net units sold are zero or negative.
    """
    return products.stock_cover(Extract(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together at least five times, with confidence and lift.

    A lift above 1 means the pair co-occurs more often than expected by chance, which can inform shelf placement.
    """
    return baskets.product_pairs(Extract(spark, data_dir)["sales_items"])


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph.

    A high weighted PageRank indicates products that drive cross-sales, regardless of their own sales.
    """
    return baskets.product_centrality(Extract(spark, data_dir)["sales_items"])


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets as candidates for product bundles.

    An itemset must appear in at least ten baskets and have a support of at least 1/500. There is no size limit.
    """
    return baskets.frequent_itemsets(Extract(spark, data_dir)["sales_items"])


def voucher_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage, cost and attributed revenue for every voucher.

    Unused vouchers appear with zeros. A transaction with two vouchers is attributed in full to both.
    """
    extract = Extract(spark, data_dir)
    return vouchers.voucher_performance(
        extract["vouchers"],
        extract["voucher_redemptions"],
        extract["sales_transactions"],
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's RFM scores: recency, frequency and spend net of refunds.

    Each score is a quintile from 1 to 5, for use in customer targeting. Tied values get the same score.
    """
    extract = Extract(spark, data_dir)
    return customers.rfm_scores(
        extract["customers"], extract["sales_transactions"], extract["product_returns"]
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each first-purchase cohort.

    Shows how retention in newer cohorts compares with older ones.
    """
    return customers.cohort_retention(Extract(spark, data_dir)["sales_transactions"])


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group loyalty accounts that are transitively linked by shared phone numbers or email addresses.

    This avoids counting one person with several accounts as several customers.
    """
    return customers.resolve_identities(Extract(spark, data_dir)["customers"])


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by category and month, with rollups, from stored sketches.

    Sketches are mergeable, so any rollup can be computed without rescanning the line items.
    """
    extract = Extract(spark, data_dir)
    summary_layer = Layer.scratch(spark, "summaries")
    sketches = estimates.customer_sketches(
        extract["sales_items"], extract["sales_transactions"], extract["products"]
    )
    summary_layer.replace("buyer_sketches", sketches)
    return estimates.active_customers(summary_layer["buyer_sketches"])


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of transaction amount by store and year.

    A few large wholesale transactions skew the mean away from typical customer spend.
    """
    return estimates.basket_quantiles(Extract(spark, data_dir)["sales_transactions"])


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on at least 0.5% of all line items, using a frequent-items sketch.

    Memory usage is fixed regardless of the number of distinct products.
    """
    return estimates.best_sellers(Extract(spark, data_dir)["sales_items"])


def sample_transactions_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of up to five transactions per store and month.

    Use `weight` to extrapolate audit findings from the sample to all transactions.
    """
    return estimates.audit_sample(Extract(spark, data_dir)["sales_transactions"])
