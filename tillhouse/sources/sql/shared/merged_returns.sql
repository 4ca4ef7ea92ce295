merged_returns AS (
    SELECT * EXCLUDE (change_id, changed_at, is_deleted) FROM (
        SELECT * FROM (FROM product_returns UNION ALL BY NAME FROM return_changes)
        QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY change_id DESC NULLS LAST) = 1
    ) WHERE is_deleted IS NOT TRUE
)
