WITH monthly AS (
    SELECT 0 AS scope, date_trunc('month', transaction_date)::DATE AS month, sum(net_amount) AS net,
           sum(total_amount) AS gross, sum(discount_amount) AS discount, sum(tax_amount) AS tax, count(*) AS receipts
    FROM sales_transactions WHERE year(transaction_date) = 2024 GROUP BY month
),
-- include: monthly_metrics
,
-- include: activity_2024
SELECT 'sales' AS section, row_number() OVER (ORDER BY month) AS row_no,
       concat_ws('|', month, format('{:,.2f}|{:,.2f}|{:,.2f}|{:,.2f}', net::DOUBLE, gross::DOUBLE, discount::DOUBLE,
                 tax::DOUBLE), receipts, coalesce(format('{:,.2f}', previous_month_revenue), '-'),
                 coalesce(format('{:,.2f}', mom_revenue_pct), '-'), '-', '-') AS cells
FROM compared
UNION ALL
SELECT 'returns', row_number() OVER (ORDER BY revenue_impact DESC, category_name, category_id),
       concat_ws('|', coalesce(category_id::VARCHAR, '-'), coalesce(category_name, '-'), sold_quantity,
                 returned_quantity, coalesce(format('{:,.2f}', return_rate_pct), '-'), format('{:,.2f}', revenue_impact))
FROM category_activity
