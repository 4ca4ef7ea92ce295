inputs AS (
    SELECT d.delivery, k.table_name, count(record_id) AS record_count,
           count(record_id) FILTER (malformed) AS malformed_count,
           count(record_id) FILTER (NOT list_contains(names, k.column_name)) AS keyless_count,
           CASE WHEN record_count = 0 THEN 'missing_table' WHEN keyless_count > 0 THEN 'missing_key_column'
                WHEN malformed_count > 0 THEN 'malformed' ELSE 'ok' END AS status
    FROM deliveries d JOIN declared k ON k.place = 1
    LEFT JOIN parsed p ON p.delivery = d.delivery AND p.table_name = k.table_name
    GROUP BY d.delivery, k.table_name
)
