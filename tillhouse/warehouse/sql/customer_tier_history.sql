WITH states AS (
    SELECT DISTINCT customer_id, change_id, changed_at, is_deleted IS TRUE AS closed, loyalty_tier, city,
           if(closed, []::VARCHAR[], [loyalty_tier, city]) AS state
    FROM (FROM customers UNION ALL BY NAME FROM customer_changes)
),
altered AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY change_id NULLS FIRST)
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY change_id NULLS FIRST) AS valid_to FROM altered
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY change_id NULLS FIRST) AS version_no,
       loyalty_tier, city, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods WHERE NOT closed
