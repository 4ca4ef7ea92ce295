WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', min(transaction_date))::DATE AS cohort_month
        FROM sales_transactions WHERE customer_id IS NOT NULL GROUP BY 1
    )
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, 100 * active_customers / cohort_size AS retention_pct,
       sum(net_amount)::DECIMAL(24, 2) AS total_revenue
FROM sales_transactions JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3
