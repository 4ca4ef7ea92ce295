WITH
-- include: cells
,
-- include: gate
SELECT *, count(*) FILTER (violations > 0) OVER (PARTITION BY delivery) AS issue_count FROM gate
