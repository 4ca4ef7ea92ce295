WITH stores AS (
    SELECT store_id, month(transaction_date) AS month_no,
           sum(net_amount) FILTER (year(transaction_date) = 2024) AS recent,
           sum(net_amount) FILTER (year(transaction_date) = 2023) AS earlier
    FROM sales_transactions WHERE year(transaction_date) IN (2023, 2024) GROUP BY ALL
)
SELECT make_date(2024, month_no, 1) AS month,
       coalesce(sum(recent), 0)::DECIMAL(24, 2) AS total_revenue,
       coalesce(sum(earlier), 0)::DECIMAL(24, 2) AS prior_year_revenue,
       (total_revenue - prior_year_revenue)::DOUBLE / nullif(prior_year_revenue, 0) * 100 AS growth_pct,
       count(recent - earlier) AS comparable_stores,
       sum(recent - earlier)::DOUBLE / nullif(sum(earlier) FILTER (recent IS NOT NULL), 0) * 100 AS like_for_like_pct
FROM stores GROUP BY month_no
