WITH versions AS (FROM customers UNION ALL BY NAME FROM customer_changes),
accounts AS (
    SELECT customer_id, bool_and(change_id IS NOT NULL) AS is_new,
           coalesce(arg_max(is_deleted, change_id), false) AS closed
    FROM versions GROUP BY 1
),
newest AS (
    SELECT * EXCLUDE (change_id, changed_at, is_deleted) FROM versions WHERE is_deleted IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC NULLS LAST) = 1
)
SELECT row_number() OVER (ORDER BY is_new, customer_id) AS customer_key, newest.*, closed AS is_deleted
FROM newest JOIN accounts USING (customer_id)
