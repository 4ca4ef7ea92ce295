WITH buyers AS (
    SELECT customer_id, (SELECT max(transaction_date) FROM sales_transactions) - max(transaction_date) AS recency_days,
           count(*) AS transaction_count, (sum(net_amount) - coalesce(any_value(paid), 0))::DECIMAL(24, 2) AS net_spend
    FROM sales_transactions
    JOIN customers USING (customer_id)
    LEFT JOIN (
        SELECT customer_id, sum(refund_amount) AS paid FROM product_returns
        WHERE lower(refund_status) = 'processed' GROUP BY 1
    ) USING (customer_id)
    GROUP BY 1
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY transaction_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY net_spend) - 1) // count(*) OVER () AS spend_score
FROM buyers
