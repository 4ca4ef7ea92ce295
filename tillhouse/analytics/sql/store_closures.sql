WITH silences AS (
    WITH stores AS (
        SELECT store_id, count(*) AS receipts, min(transaction_date) AS first_day,
               (SELECT max(transaction_date) FROM sales_transactions) AS last_day
        FROM sales_transactions GROUP BY store_id
    ),
    silent_days AS (
        SELECT *, transaction_date - (row_number() OVER (PARTITION BY store_id ORDER BY transaction_date))::INT AS run
        FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS transaction_date FROM stores)
        ANTI JOIN sales_transactions USING (store_id, transaction_date)
    )
    SELECT store_id, min(transaction_date) AS closed_from, max(transaction_date) AS closed_to, count(*) AS closed_days,
           closed_to < last_day AS reopened,
           receipts / (last_day - first_day + 1 - closed_days) * closed_days AS expected_receipts
    FROM silent_days GROUP BY store_id, receipts, first_day, last_day, run HAVING closed_days >= 14
),
silent_days AS (
    SELECT store_id, closed_from, closed_from + unnest(range(closed_days))::INT AS day FROM silences
),
judged AS (
    SELECT store_id, closed_from, day >= opened_on AND (closed_on IS NULL OR day <= closed_on) AND NOT EXISTS (
        FROM store_shutdowns s
        WHERE s.store_id = d.store_id AND day >= first_day AND (last_day IS NULL OR day <= last_day)
    ) AS is_open
    FROM silent_days d JOIN stores USING (store_id)
)
FROM silences
LEFT JOIN (SELECT store_id, closed_from, count(*) FILTER (is_open) AS unexplained_days FROM judged GROUP BY ALL)
USING (store_id, closed_from)
