WITH
-- include: dimension_keys
SELECT item_id AS sales_item_key, item_id, transaction_id, date_key, store_key, customer_key, product_key,
       transaction_date, quantity, unit_price, line_total
FROM keyed_lines
