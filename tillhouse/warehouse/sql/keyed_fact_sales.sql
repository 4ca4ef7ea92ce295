WITH
-- include: dimension_keys
SELECT transaction_id AS sales_key, transaction_id, date_key, store_key, customer_key, transaction_date,
       CASE WHEN regexp_full_match(transaction_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
            THEN transaction_date + try_cast(transaction_time AS TIME) END AS transaction_ts,
       payment_method, total_amount AS gross_amount, discount_amount, tax_amount, net_amount,
       (SELECT count(*) FROM sales_items i WHERE i.transaction_id = t.transaction_id) AS item_count
FROM keyed_sales t
