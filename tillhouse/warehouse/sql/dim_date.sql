WITH known AS (
    SELECT transaction_date AS day FROM sales_transactions UNION SELECT return_date FROM product_returns
    UNION SELECT DATE '2023-01-01' UNION SELECT DATE '2024-12-31'
)
SELECT strftime(day, '%Y%m%d')::BIGINT AS date_key, day::DATE AS full_date, year(day) AS year, quarter(day) AS quarter,
       month(day) AS month, monthname(day) AS month_name, strftime(day, '%U')::BIGINT AS week_of_year,
       dayofmonth(day) AS day_of_month, dayofweek(day) + 1 AS day_of_week, dayname(day) AS day_name,
       isodow(day) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM known)
