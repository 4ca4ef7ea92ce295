WITH steps AS (
    SELECT DISTINCT *, CASE WHEN is_deleted THEN 'cancelled' WHEN lower(refund_status) = 'processed' THEN 'processed'
                            ELSE 'unpaid' END AS step
    FROM return_changes
)
SELECT return_id, count(*) AS change_count, last(step ORDER BY change_id) AS state,
       first(changed_at ORDER BY change_id) FILTER (step = 'processed') AS processed_at,
       first(changed_at::DATE - return_date ORDER BY change_id) FILTER (step = 'processed') AS days_to_refund
FROM steps GROUP BY 1
