WITH
-- include: dimension_keys
SELECT return_id AS return_key, return_id, transaction_id, item_id, date_key, customer_key, product_key, return_date,
       return_quantity, return_reason, refund_amount, refund_status
FROM keyed_returns
