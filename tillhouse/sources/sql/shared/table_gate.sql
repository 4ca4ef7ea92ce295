table_gate AS (
    SELECT 'null_key' AS check_name, k.table_name, k.column_name, count(c.place) - count(value) AS violations
    FROM declared k LEFT JOIN table_cells c ON c.table_name = k.table_name AND c.place = 1
    WHERE k.place = 1 GROUP BY ALL
    UNION ALL
    SELECT 'duplicate_key', k.table_name, k.column_name, count(c.place) - count(DISTINCT [value]) FILTER (c.place = 1)
    FROM declared k LEFT JOIN table_cells c ON c.table_name = k.table_name AND c.place = 1
    WHERE k.place = 1 GROUP BY ALL
    UNION ALL
    SELECT 'orphan', table_name, column_name, count(value)
    FROM foreign_keys LEFT JOIN (
        SELECT * FROM table_cells ANTI JOIN (SELECT * FROM table_cells WHERE place = 1) USING (column_name, value)
    ) USING (table_name, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'line_total', 'sales_items', 'line_total', count(*)
    FROM sales_items WHERE line_total != quantity * unit_price
)
