WITH
-- include: cells
SELECT min(record_id) AS first_record_id, delivery, table_name, id AS key_value, count(*) AS record_count,
       count(*) - 1 AS duplicates, count(DISTINCT line) AS variants
FROM cells WHERE place = 1 GROUP BY ALL HAVING id IS NULL OR count(*) > 1
