SELECT item_id, transaction_id, product_id, transaction_date, store_id, customer_id, quantity, line_total
FROM sales_items JOIN sales_transactions USING (transaction_id)
