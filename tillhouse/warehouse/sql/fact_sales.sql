SELECT transaction_id::VARCHAR AS transaction_id, customer_id::VARCHAR AS customer_id, store_id::VARCHAR AS store_id,
       transaction_date, transaction_time, payment_method, total_amount::DOUBLE AS gross_amount,
       discount_amount::DOUBLE AS discount_amount, tax_amount::DOUBLE AS tax_amount, net_amount::DOUBLE AS net_amount
FROM sales_transactions
