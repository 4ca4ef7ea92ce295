SELECT item_id::VARCHAR AS item_id, transaction_id::VARCHAR AS transaction_id, product_id::VARCHAR AS product_id,
       transaction_date, quantity, unit_price::DOUBLE AS unit_price, line_total::DOUBLE AS line_total
FROM sales_items JOIN sales_transactions USING (transaction_id)
