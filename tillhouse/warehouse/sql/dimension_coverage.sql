WITH facts AS (
    SELECT 'fact_sales' AS fact, transaction_date AS day, store_id, customer_id, net_amount AS amount
    FROM sales_transactions
    UNION ALL BY NAME
    SELECT 'fact_sales_item' AS fact, transaction_date AS day, product_id, line_total AS amount
    FROM sales_items JOIN sales_transactions USING (transaction_id)
    UNION ALL BY NAME
    SELECT 'fact_returns' AS fact, return_date AS day, customer_id, product_id, refund_amount AS amount
    FROM product_returns
),
links AS (
    SELECT fact, unnest(dimensions) AS dimension FROM (VALUES
        ('fact_sales', ['dim_date', 'dim_store', 'dim_customer']),
        ('fact_sales_item', ['dim_date', 'dim_product']),
        ('fact_returns', ['dim_date', 'dim_customer', 'dim_product'])
    ) AS listed(fact, dimensions)
),
judged AS (
    SELECT fact, dimension, amount, CASE dimension
        WHEN 'dim_date' THEN year(day) IN (2023, 2024)
        WHEN 'dim_store' THEN store_id IS NOT NULL
        WHEN 'dim_customer' THEN customer_id IN (SELECT customer_id FROM customers)
        ELSE product_id IN (SELECT product_id FROM products) END IS NOT TRUE AS lost
    FROM links LEFT JOIN facts USING (fact)
)
SELECT fact, dimension, count(amount) AS row_count, count(amount) FILTER (lost) AS unmatched_rows,
       coalesce(sum(amount) FILTER (lost), 0)::DECIMAL(24, 2) AS unmatched_amount
FROM judged GROUP BY ALL
