SELECT DISTINCT store_id::VARCHAR AS store_id FROM sales_transactions
