WITH
-- include: cells
SELECT record_id, delivery, max(id) FILTER (place = 1) AS transaction_id, max(id) FILTER (place = 2) AS customer_id,
       max(id) FILTER (place = 3) AS store_id, max(day) FILTER (place = 4) AS transaction_date,
       max(clock) FILTER (place = 5) AS transaction_time, max(value) FILTER (place = 6) AS payment_method,
       max(number) FILTER (place = 7) AS total_amount, max(number) FILTER (place = 8) AS discount_amount,
       max(number) FILTER (place = 9) AS tax_amount, max(number) FILTER (place = 10) AS net_amount
FROM cells WHERE table_name = 'sales_transactions' GROUP BY ALL
