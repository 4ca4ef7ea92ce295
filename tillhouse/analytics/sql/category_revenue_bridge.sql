WITH years AS (
    SELECT product_id,
           sum(if(year(transaction_date) = 2023, quantity, 0)) AS old_units,
           sum(if(year(transaction_date) = 2024, quantity, 0)) AS new_units,
           sum(if(year(transaction_date) = 2023, line_total, 0)) AS old_sales,
           sum(if(year(transaction_date) = 2024, line_total, 0)) AS new_sales,
           least(old_units, new_units) > 0 AS continued
    FROM sales_items JOIN sales_transactions USING (transaction_id)
    WHERE year(transaction_date) IN (2023, 2024) GROUP BY product_id
)
SELECT category_id, category_name,
       sum(old_sales)::DECIMAL(24, 2) AS sales_before, sum(new_sales)::DECIMAL(24, 2) AS sales_after,
       sum(if(continued, (new_units - old_units) * (old_sales::DOUBLE / old_units), 0)) AS volume_effect,
       sum(if(continued, new_sales::DOUBLE - new_units * (old_sales::DOUBLE / old_units), 0)) AS price_effect,
       sum(if(new_units > 0 AND NOT continued, new_sales - old_sales, 0))::DECIMAL(24, 2) AS new_products,
       sum(if(new_units <= 0, new_sales - old_sales, 0))::DECIMAL(24, 2) AS lost_products
FROM years JOIN products USING (product_id) LEFT JOIN categories USING (category_id)
GROUP BY ALL
