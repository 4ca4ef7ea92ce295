WITH
-- include: merged_sales
,
sales AS (
    SELECT transaction_id, customer_id,
           CASE WHEN regexp_full_match(transaction_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
                THEN transaction_date + try_cast(transaction_time AS TIME) END AS sold_at,
           net_amount
    FROM merged_sales WHERE change_id IS NOT NULL
)
SELECT s.*,
       CASE WHEN x.change_id IS NULL THEN c.loyalty_tier WHEN NOT x.is_deleted THEN x.loyalty_tier END AS loyalty_tier,
       CASE WHEN x.change_id IS NOT NULL THEN 'change' WHEN c.customer_id IS NOT NULL THEN 'extract'
            ELSE 'none' END AS tier_source
FROM sales s
LEFT JOIN customers c ON c.customer_id = s.customer_id
LEFT JOIN customer_changes x ON x.customer_id = s.customer_id AND x.changed_at <= s.sold_at
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY x.change_id DESC) = 1
