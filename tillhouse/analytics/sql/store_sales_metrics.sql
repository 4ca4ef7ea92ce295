WITH monthly AS (
    SELECT store_id AS scope, date_trunc('month', transaction_date)::DATE AS month, sum(net_amount) AS net,
           net::DOUBLE AS total_revenue, count(*) AS transaction_count
    FROM sales_transactions WHERE year(transaction_date) IN (2023, 2024) GROUP BY 1, 2
),
-- include: monthly_metrics
SELECT * EXCLUDE (net) RENAME (scope AS store_id) FROM compared
