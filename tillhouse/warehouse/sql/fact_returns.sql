SELECT return_id::VARCHAR AS return_id, transaction_id::VARCHAR AS transaction_id, item_id::VARCHAR AS item_id,
       customer_id::VARCHAR AS customer_id, product_id::VARCHAR AS product_id, return_date, return_quantity,
       refund_amount::DOUBLE AS refund_amount, return_reason, refund_status
FROM product_returns
