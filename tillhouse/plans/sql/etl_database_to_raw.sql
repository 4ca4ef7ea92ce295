WITH
-- include: table_cells
,
-- include: table_gate
,
parsed AS (SELECT [phone] AS fields FROM customers),
-- include: readings
,
counts AS (
    SELECT table_name, count(*) FILTER (place = 1) AS rows_read,
           count(place) FILTER (c.value IS NULL OR (column_name = 'phone' AND whole IS NULL)) AS null_cells
    FROM declarations LEFT JOIN table_cells c USING (table_name) LEFT JOIN readings r ON r.value = c.value
    GROUP BY ALL
)
SELECT table_name, rows_read, null_cells, failed_checks,
       if(sum(failed_checks) OVER () = 0, rows_read, 0) AS rows_loaded
FROM counts
JOIN (SELECT table_name, count(*) FILTER (violations > 0) AS failed_checks FROM table_gate GROUP BY 1) USING (table_name)
