WITH
-- include: cells
SELECT record_id, delivery, max(id) FILTER (place = 1) AS product_id, max(value) FILTER (place = 2) AS product_name,
       max(id) FILTER (place = 3) AS category_id, max(number) FILTER (place = 4) AS unit_price,
       max(number) FILTER (place = 5) AS cost_price,
       max(try_cast(whole AS BIGINT)) FILTER (place = 6) AS stock_quantity, max(flag) FILTER (place = 7) AS is_active
FROM cells WHERE table_name = 'products' GROUP BY ALL
