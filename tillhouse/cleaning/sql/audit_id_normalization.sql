WITH
-- include: cells
SELECT delivery, table_name, column_name, if(integer_mode, 'integer', 'text') AS mode, count(*) AS value_count,
       count(*) FILTER (id != value) AS rewritten, count(*) - count(id) AS lost,
       count(DISTINCT value) AS distinct_before, count(DISTINCT id) AS distinct_after
FROM cells WHERE suffix(column_name, '_id') AND value IS NOT NULL GROUP BY ALL
