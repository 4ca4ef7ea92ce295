SELECT date_trunc('hour', changed_at) AS window_start, sum(copies)::BIGINT AS received_rows, count(*) AS change_count,
       count(*) FILTER (is_deleted) AS delete_count,
       count(*) FILTER (NOT is_deleted AND transaction_date < changed_at::DATE) AS backdated_count,
       coalesce(sum(net_amount) FILTER (NOT is_deleted), 0)::DECIMAL(24, 2) AS net_total
FROM (SELECT *, count(*) AS copies FROM transaction_changes GROUP BY ALL) GROUP BY 1
