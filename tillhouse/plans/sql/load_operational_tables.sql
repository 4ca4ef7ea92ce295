WITH
-- include: cells
,
-- include: constraints
,
valid AS MATERIALIZED (
    SELECT record_id, delivery, table_name, max(whole) FILTER (place = 1) AS own_key
    FROM cells ANTI JOIN (SELECT record_id FROM broken_rules WHERE also_in_cents) USING (record_id)
    GROUP BY ALL
    HAVING bool_and(if(value IS NULL, NOT mandatory OR (fallback IS NOT NULL AND NOT named), fits))
),
needs AS MATERIALIZED (
    SELECT record_id, delivery, parent_table AS table_name, whole AS own_key
    FROM cells JOIN foreign_keys USING (table_name, column_name) WHERE value IS NOT NULL
),
-- Pass n settles the tables with n ancestors in a row; the longest such chain has three.
passes AS (
    WITH RECURSIVE judged AS (
        SELECT 0 AS pass, *, true AS kept FROM valid
        UNION ALL
        SELECT (SELECT max(pass) + 1 FROM judged), record_id, delivery, table_name, own_key,
               record_id = min(record_id) OVER (PARTITION BY delivery, table_name, own_key)
               AND (unique_value IS NULL
                    OR record_id = min(record_id) OVER (PARTITION BY delivery, table_name, unique_value))
        FROM valid LEFT JOIN unique_values USING (record_id, delivery, table_name)
        WHERE (SELECT max(pass) FROM judged) < 4 AND record_id NOT IN (
            SELECT needs.record_id
            FROM needs ANTI JOIN (SELECT * FROM judged WHERE kept) USING (delivery, table_name, own_key)
        )
    )
    SELECT record_id, kept FROM judged WHERE pass = 4
)
SELECT delivery, table_name, count(parsed.record_id) AS rows_read, rows_read - count(v.record_id) AS rows_invalid,
       count(v.record_id) - count(kept) AS rows_orphaned, count(*) FILTER (NOT kept) AS rows_repeated,
       count(*) FILTER (kept) AS rows_loaded
FROM (SELECT * FROM deliveries, declarations)
LEFT JOIN parsed USING (delivery, table_name)
LEFT JOIN (SELECT record_id FROM valid) v ON v.record_id = parsed.record_id
LEFT JOIN passes ON passes.record_id = parsed.record_id
GROUP BY delivery, table_name
