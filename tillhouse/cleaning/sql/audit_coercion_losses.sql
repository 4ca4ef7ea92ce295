WITH
-- include: cells
,
judged AS (
    SELECT *, CASE kind WHEN 'date' THEN day IS NULL WHEN 'boolean' THEN flag IS NULL
                        WHEN 'm12' THEN number IS NULL WHEN 'm14' THEN number IS NULL ELSE whole IS NULL END AS is_lost
    FROM cells WHERE value IS NOT NULL
)
SELECT delivery, table_name, column_name, count(value) AS value_count, count(*) FILTER (is_lost) AS lost,
       min(record_id) FILTER (is_lost) AS first_lost_record
FROM (
    SELECT * FROM deliveries, declared
    WHERE kind IN ('date', 'boolean', 'm12', 'm14') OR suffix(column_name, 'quantity') OR column_name = 'phone'
) LEFT JOIN judged USING (delivery, table_name, column_name)
GROUP BY ALL
