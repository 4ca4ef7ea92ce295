SELECT grouping(month, store_id, method)::BIGINT AS subtotal_level, month, store_id, method AS payment_method,
       count(*) AS transaction_count, count(DISTINCT customer_id) AS customer_count,
       sum(net_amount)::DECIMAL(24, 2) AS total_revenue, sum(discount_amount)::DECIMAL(24, 2) AS discounts
FROM (
    SELECT *, date_trunc('month', transaction_date)::DATE AS month, lower(trim(payment_method, E' \t\r\n')) AS method
    FROM sales_transactions
)
GROUP BY CUBE (month, store_id, method) HAVING count(*) > 0
