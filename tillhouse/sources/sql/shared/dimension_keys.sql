store_keys AS (
    SELECT row_number() OVER (ORDER BY store_id) AS store_key, store_id
    FROM (SELECT DISTINCT store_id FROM sales_transactions)
),
customer_keys AS (SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id FROM customers),
product_keys AS (SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id FROM products),
keyed_sales AS (
    SELECT *, strftime(transaction_date, '%Y%m%d')::BIGINT AS date_key
    FROM sales_transactions JOIN store_keys USING (store_id) LEFT JOIN customer_keys USING (customer_id)
),
keyed_lines AS (SELECT * FROM sales_items JOIN keyed_sales USING (transaction_id) JOIN product_keys USING (product_id)),
keyed_returns AS (
    SELECT *, strftime(return_date, '%Y%m%d')::BIGINT AS date_key
    FROM product_returns JOIN product_keys USING (product_id) LEFT JOIN customer_keys USING (customer_id)
)
