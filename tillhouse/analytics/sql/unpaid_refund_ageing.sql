WITH aged AS (
    SELECT lower(trim(refund_status, e' \t\r\n')) AS status, refund_amount, return_date,
           max(return_date) OVER () - return_date AS age
    FROM product_returns
)
SELECT status,
       CASE WHEN age >= 365 THEN 365 WHEN age >= 90 THEN 90 WHEN age >= 30 THEN 30 WHEN age >= 7 THEN 7
            ELSE 0 END::BIGINT AS min_age_days,
       count(*) AS return_count, sum(refund_amount)::DECIMAL(24, 2) AS claimed_amount,
       min(return_date) AS oldest_return_date
FROM aged WHERE status != 'processed' GROUP BY ALL
