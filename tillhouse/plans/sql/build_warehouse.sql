SELECT table_name, row_count, control_total::DECIMAL(24, 2) AS control_total
FROM (
    SELECT 'dim_date' AS table_name, 731::BIGINT AS row_count, NULL AS control_total
    UNION ALL SELECT 'dim_store', count(DISTINCT store_id), NULL FROM sales_transactions
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM customers
    UNION ALL SELECT 'dim_product', count(*), NULL FROM products
    UNION ALL SELECT 'fact_sales', count(*), coalesce(sum(net_amount), 0) FROM sales_transactions
    UNION ALL SELECT 'fact_sales_item', count(*), coalesce(sum(line_total), 0)
              FROM sales_items SEMI JOIN sales_transactions USING (transaction_id)
    UNION ALL SELECT 'fact_returns', count(*), coalesce(sum(refund_amount), 0) FROM product_returns
)
ORDER BY table_name
