WITH
-- include: table_cells
SELECT k.table_name, count(c.place) AS row_count
FROM declared k LEFT JOIN table_cells c ON c.table_name = k.table_name AND c.place = 1
WHERE k.place = 1 GROUP BY ALL
