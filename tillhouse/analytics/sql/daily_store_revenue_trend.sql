WITH daily AS (SELECT store_id, transaction_date AS day, sum(net_amount) AS net FROM sales_transactions GROUP BY ALL),
grid AS (
    SELECT store_id, DATE '2023-01-01' + unnest(range(731))::INT AS calendar_date
    FROM (SELECT DISTINCT store_id FROM daily)
)
SELECT grid.*, coalesce(sum(net) FILTER (day = calendar_date), 0)::DECIMAL(24, 2) AS revenue,
       coalesce(sum(net) FILTER (day > calendar_date - 7), 0)::DECIMAL(24, 2) AS revenue_7d,
       coalesce(sum(net) FILTER (year(day) = year(calendar_date)), 0)::DECIMAL(24, 2) AS revenue_ytd
FROM grid LEFT JOIN daily ON daily.store_id = grid.store_id AND day BETWEEN calendar_date - 366 AND calendar_date
GROUP BY ALL
