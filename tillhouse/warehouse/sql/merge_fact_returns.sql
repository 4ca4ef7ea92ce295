WITH
-- include: merged_returns
SELECT k.return_id,
       CASE WHEN a.return_id IS NULL AND b.return_id IS NULL THEN 'ignored' WHEN b.return_id IS NULL THEN 'inserted'
            WHEN a.return_id IS NULL THEN 'deleted' WHEN a IS NOT DISTINCT FROM b THEN 'unchanged'
            ELSE 'updated' END AS outcome,
       b.refund_status AS old_status, a.refund_status AS new_status,
       (coalesce(if(lower(a.refund_status) = 'processed', a.refund_amount, 0), 0)
        - coalesce(if(lower(b.refund_status) = 'processed', b.refund_amount, 0), 0))::DECIMAL(24, 2) AS processed_delta
FROM (SELECT DISTINCT return_id FROM return_changes) k
LEFT JOIN product_returns b ON b.return_id = k.return_id
LEFT JOIN merged_returns a ON a.return_id = k.return_id
