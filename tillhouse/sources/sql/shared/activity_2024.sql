activity AS (
    SELECT product_id, category_id, coalesce(sold, 0)::BIGINT AS sold_qty,
           coalesce(gross, 0)::DECIMAL(24, 2) AS gross_sales, coalesce(returned, 0)::BIGINT AS returned_qty,
           coalesce(paid, 0)::DECIMAL(24, 2) AS refund_amount
    FROM products
    LEFT JOIN (
        SELECT product_id, sum(quantity) AS sold, sum(line_total) AS gross
        FROM sales_items JOIN sales_transactions USING (transaction_id) WHERE year(transaction_date) = 2024 GROUP BY 1
    ) USING (product_id)
    LEFT JOIN (
        SELECT product_id, sum(return_quantity) AS returned,
               sum(refund_amount) FILTER (lower(refund_status) = 'processed') AS paid
        FROM product_returns WHERE year(return_date) = 2024 GROUP BY 1
    ) USING (product_id)
),
category_activity AS (
    SELECT category_id, category_name, sum(sold_qty)::BIGINT AS sold_quantity,
           sum(returned_qty)::BIGINT AS returned_quantity,
           returned_quantity / nullif(sold_quantity, 0) * 100 AS return_rate_pct,
           sum(refund_amount)::DOUBLE AS revenue_impact
    FROM activity LEFT JOIN categories USING (category_id)
    GROUP BY category_id, category_name
)
