WITH versions AS (
    SELECT transaction_id, transaction_date, store_id, customer_id, NULL::BIGINT AS change_id, false AS is_deleted
    FROM sales_transactions
    UNION ALL
    SELECT transaction_id, transaction_date, store_id, customer_id, change_id, is_deleted FROM transaction_changes
),
receipts AS (
    FROM versions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC NULLS LAST) = 1
)
SELECT item_id, transaction_id, product_id, transaction_date, store_id, customer_id, quantity, unit_price, line_total,
       change_id AS last_change_id
FROM sales_items JOIN receipts USING (transaction_id)
WHERE NOT is_deleted
