merged_sales AS (
    SELECT * EXCLUDE (changed_at, is_deleted) FROM (
        SELECT * FROM (FROM sales_transactions UNION ALL BY NAME FROM transaction_changes)
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC NULLS LAST) = 1
    ) WHERE is_deleted IS NOT TRUE
)
