WITH
-- include: dimension_keys
SELECT table_name, row_count, day_count, coalesce(key_total, 0)::BIGINT AS key_total
FROM (
    SELECT 'dim_date' AS table_name, 731::BIGINT AS row_count, 731::BIGINT AS day_count, 0 AS key_total
    UNION ALL SELECT 'dim_store', count(*), 0, sum(store_key) FROM store_keys
    UNION ALL SELECT 'dim_customer', count(*), 0, sum(customer_key) FROM customer_keys
    UNION ALL SELECT 'dim_product', count(*), 0, sum(product_key) FROM product_keys
    UNION ALL SELECT 'fact_sales', count(*), count(DISTINCT date_key), sum(store_key + coalesce(customer_key, 0))
              FROM keyed_sales
    UNION ALL SELECT 'fact_sales_item', count(*), count(DISTINCT date_key),
                     sum(store_key + product_key + coalesce(customer_key, 0)) FROM keyed_lines
    UNION ALL SELECT 'fact_returns', count(*), count(DISTINCT date_key), sum(product_key + coalesce(customer_key, 0))
              FROM keyed_returns
)
