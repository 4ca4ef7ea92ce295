WITH
-- include: merged_sales
,
-- include: merged_returns
SELECT 'fact_sales' AS table_name, count(*) AS row_count, coalesce(sum(net_amount), 0)::DECIMAL(24, 2) AS control_total
FROM merged_sales
UNION ALL
SELECT 'fact_returns', count(*), coalesce(sum(refund_amount), 0)::DECIMAL(24, 2) FROM merged_returns
UNION ALL
SELECT 'dim_customer', count(*), NULL
FROM (SELECT customer_id FROM customers UNION SELECT customer_id FROM customer_changes WHERE NOT is_deleted)
