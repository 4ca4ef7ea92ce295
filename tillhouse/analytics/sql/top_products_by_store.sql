SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY sum(line_total) DESC, product_id) AS sales_rank,
       product_id, product_name, sum(quantity)::BIGINT AS sold_qty, sum(line_total)::DECIMAL(24, 2) AS gross_sales
FROM sales_items JOIN sales_transactions USING (transaction_id) JOIN products USING (product_id)
WHERE year(transaction_date) = 2024
GROUP BY store_id, product_id, product_name
QUALIFY sales_rank <= 10
