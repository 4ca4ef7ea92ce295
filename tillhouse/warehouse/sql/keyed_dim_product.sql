SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_name, category_id, category_name,
       unit_price, cost_price, is_active
FROM products LEFT JOIN categories USING (category_id)
