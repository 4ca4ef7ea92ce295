WITH
-- include: cells
,
-- include: gate
,
-- include: inputs
,
verdicts AS (
    SELECT delivery, count(*) FILTER (violations > 0) AS failed_checks
    FROM gate ANTI JOIN (SELECT * FROM inputs WHERE status != 'ok') USING (delivery) GROUP BY ALL
)
SELECT delivery, table_name,
       CASE WHEN failed_checks IS NULL THEN 'unreadable' WHEN failed_checks > 0 THEN 'rejected' ELSE 'loaded' END AS status,
       failed_checks, record_count AS rows_read, if(failed_checks = 0, record_count, 0) AS rows_loaded
FROM inputs LEFT JOIN verdicts USING (delivery)
