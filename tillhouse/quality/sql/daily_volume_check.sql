WITH last_day AS (
    SELECT max(day) AS day
    FROM (
        SELECT transaction_date AS day FROM sales_transactions
        UNION ALL SELECT redemption_date FROM voucher_redemptions
        UNION ALL SELECT return_date FROM product_returns
    )
),
days AS (
    SELECT unnest(generate_series(min(transaction_date), (FROM last_day), INTERVAL 1 DAY))::DATE AS day
    FROM sales_transactions
),
counted AS (
    SELECT day, count(transaction_id) AS transaction_count
    FROM days LEFT JOIN sales_transactions ON transaction_date = day GROUP BY day
),
compared AS (
    SELECT d.*, e.transaction_count AS earlier_count
    FROM counted d LEFT JOIN counted e ON e.day < d.day AND isodow(e.day) = isodow(d.day) AND e.transaction_count > 0
    QUALIFY row_number() OVER (PARTITION BY d.day ORDER BY e.day DESC) <= 8
)
SELECT day, transaction_count, median(earlier_count)::DOUBLE AS usual_count,
       CASE WHEN transaction_count = 0 AND usual_count > 0 THEN 'missing'
            WHEN transaction_count < usual_count / 2 THEN 'low'
            WHEN transaction_count > usual_count * 2 THEN 'high' ELSE 'ok' END AS status
FROM compared
GROUP BY day, transaction_count
