WITH baskets AS (
    SELECT transaction_id, list_sort(list((product_id, quantity, unit_price))) AS basket FROM sales_items GROUP BY 1
),
receipts AS (
    SELECT *, epoch(transaction_date + try_cast(transaction_time AS TIME))::BIGINT AS rung_at
    FROM sales_transactions JOIN baskets USING (transaction_id)
    WHERE regexp_full_match(transaction_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
)
SELECT transaction_id, lag(transaction_id) OVER w AS previous_transaction_id, store_id,
       rung_at - lag(rung_at) OVER w AS gap_seconds, net_amount
FROM receipts
WINDOW w AS (PARTITION BY store_id, customer_id, basket ORDER BY rung_at, transaction_id)
QUALIFY gap_seconds <= 120
