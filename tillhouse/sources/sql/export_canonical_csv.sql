WITH
-- include: table_cells
SELECT table_name, column_name, count(c.place) AS row_count, count(c.place) - count(nullif(value, '')) AS null_count,
       count(DISTINCT nullif(value, '')) AS distinct_count,
       CASE WHEN k.kind LIKE 'text%' OR k.kind = 'time' THEN coalesce(sum(length(value)), 0) END::BIGINT AS text_length
FROM declared k LEFT JOIN table_cells c USING (table_name, column_name)
GROUP BY table_name, column_name, k.kind
