SELECT product_id::VARCHAR AS product_id, product_name, category_id::VARCHAR AS category_id, category_name,
       unit_price::DOUBLE AS unit_price
FROM products LEFT JOIN categories USING (category_id)
