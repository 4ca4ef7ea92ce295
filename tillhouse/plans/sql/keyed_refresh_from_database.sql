WITH
-- include: table_cells
,
-- include: table_gate
,
-- include: dimension_keys
,
facts (table_name, partition_name, store_key, customer_key, product_key, amount) AS (
    SELECT 'fact_sales', 'transaction_date=' || transaction_date, store_key, customer_key, 0, net_amount
    FROM keyed_sales
    UNION ALL
    SELECT 'fact_sales_item', 'transaction_date=' || transaction_date, store_key, customer_key, product_key, line_total
    FROM keyed_lines
    UNION ALL
    SELECT 'fact_returns', 'return_date=' || return_date, 0, customer_key, product_key, refund_amount
    FROM keyed_returns
)
SELECT table_name, partition_name, count(*) AS row_count, sum(store_key)::BIGINT AS store_key_total,
       coalesce(sum(customer_key), 0)::BIGINT AS customer_key_total, sum(product_key)::BIGINT AS product_key_total,
       sum(amount)::DECIMAL(24, 2) AS amount
FROM facts
WHERE NOT EXISTS (FROM table_gate WHERE violations > 0)
GROUP BY ALL
