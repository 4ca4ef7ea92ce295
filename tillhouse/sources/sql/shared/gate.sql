-- include: wrong_lines
,
-- include: orphans
,
gate AS (
    SELECT delivery, check_name, table_name, column_name, sum(violations)::BIGINT AS violations
    FROM (
        SELECT delivery, check_name, table_name, column_name, 0 AS violations
        FROM deliveries, (
            SELECT unnest(['null_key', 'duplicate_key']) AS check_name, table_name, column_name
            FROM declared WHERE place = 1
            UNION ALL SELECT 'orphan', table_name, column_name FROM foreign_keys
            UNION ALL SELECT 'line_total', 'sales_items', 'line_total'
        )
        UNION ALL SELECT delivery, 'null_key', table_name, column_name, 1 FROM cells WHERE place = 1 AND id IS NULL
        UNION ALL SELECT delivery, 'duplicate_key', table_name, column_name, count(*) - 1
                  FROM cells WHERE place = 1 GROUP BY delivery, table_name, column_name, id
        UNION ALL SELECT delivery, 'orphan', table_name, column_name, 1 FROM orphans
        UNION ALL SELECT delivery, 'line_total', 'sales_items', 'line_total', 1 FROM wrong_lines
    )
    GROUP BY ALL
)
