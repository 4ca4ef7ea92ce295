WITH
-- include: merged_sales
,
months AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month,
           coalesce(sum(net_amount) FILTER (NOT merged), 0)::DECIMAL(24, 2) AS revenue_before,
           coalesce(sum(net_amount) FILTER (merged), 0)::DECIMAL(24, 2) AS revenue_after,
           count(*) FILTER (NOT merged) AS count_before, count(*) FILTER (merged) AS count_after
    FROM (SELECT transaction_date, net_amount, false AS merged FROM sales_transactions
          UNION ALL SELECT transaction_date, net_amount, true FROM merged_sales)
    WHERE transaction_date IS NOT NULL GROUP BY 1
)
SELECT *, (revenue_after - lag(revenue_after) OVER w) / nullif(lag(revenue_after) OVER w, 0) * 100 AS mom_revenue_pct
FROM months WINDOW w AS (ORDER BY month)
