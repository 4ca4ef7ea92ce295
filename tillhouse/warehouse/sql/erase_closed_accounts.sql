WITH closed AS (SELECT customer_id FROM customer_changes GROUP BY ALL HAVING arg_max(is_deleted, change_id)),
names (table_name, describes_accounts) AS (
    VALUES ('customers', true), ('customer_changes', true), ('sales_transactions', false),
           ('transaction_changes', false), ('voucher_redemptions', false), ('product_returns', false),
           ('return_changes', false)
),
stored (table_name, customer_id, amount) AS (
    SELECT 'customers', customer_id, 0 FROM customers
    UNION ALL SELECT 'customer_changes', customer_id, 0 FROM customer_changes
    UNION ALL SELECT 'sales_transactions', customer_id, net_amount FROM sales_transactions
    UNION ALL SELECT 'transaction_changes', customer_id, net_amount FROM transaction_changes
    UNION ALL SELECT 'voucher_redemptions', customer_id, discount_applied FROM voucher_redemptions
    UNION ALL SELECT 'product_returns', customer_id, refund_amount FROM product_returns
    UNION ALL SELECT 'return_changes', customer_id, refund_amount FROM return_changes
),
marked AS (SELECT *, coalesce(customer_id IN (FROM closed), false) AS erased FROM stored),
judged AS (
    SELECT *, erased IS NOT NULL AND NOT (erased AND describes_accounts) AS stays
    FROM names LEFT JOIN marked USING (table_name)
)
SELECT table_name,
       count(*) FILTER (erased) AS rows_erased,
       count(*) FILTER (stays) AS row_count,
       count(DISTINCT customer_id) FILTER (NOT erased) AS customer_count,
       count(*) FILTER (stays AND (erased OR customer_id IS NULL)) AS anonymous_rows,
       coalesce(sum(amount), 0)::DECIMAL(24, 2) AS amount_total
FROM judged
GROUP BY table_name
