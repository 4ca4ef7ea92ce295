WITH monthly AS (
    SELECT 0 AS scope, date_trunc('month', transaction_date)::DATE AS month, sum(net_amount) AS net,
           net::DOUBLE AS total_revenue, sum(total_amount)::DOUBLE AS gross_sales,
           sum(discount_amount)::DOUBLE AS discounts, sum(tax_amount)::DOUBLE AS tax_amount,
           count(*) AS transaction_count
    FROM sales_transactions WHERE year(transaction_date) IN (2023, 2024) GROUP BY month
),
-- include: monthly_metrics
SELECT * EXCLUDE (scope, net) FROM compared ORDER BY month
