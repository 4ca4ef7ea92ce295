WITH
-- include: cells
,
judged AS (
    SELECT record_id,
           CASE WHEN bool_or(value IS NULL AND mandatory AND (named OR fallback IS NULL)) THEN 'missing_value'
                WHEN bool_or(value IS NOT NULL AND NOT fits) THEN 'bad_value' ELSE 'accepted' END AS verdict
    FROM cells GROUP BY 1
)
SELECT delivery, table_name, coalesce(verdict, 'malformed') AS outcome, count(*) AS record_count,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM parsed LEFT JOIN judged USING (record_id) GROUP BY ALL
