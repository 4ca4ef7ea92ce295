SELECT return_id,
       min(return_id) OVER (
           PARTITION BY transaction_id, item_id, customer_id, product_id, return_date, return_quantity, refund_amount
       ) AS first_return_id,
       item_id, return_date, refund_amount, lower(trim(refund_status, E' \t\r\n')) = 'processed' AS is_processed
FROM product_returns
QUALIFY return_id > first_return_id
