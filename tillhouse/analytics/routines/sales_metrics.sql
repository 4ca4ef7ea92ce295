-- Monthly sales with the change from the row before and from the row twelve back.
CREATE OR REPLACE TEMPORARY FUNCTION $function(start_date DATE, end_date DATE)
RETURNS TABLE
RETURN
WITH months AS (
    SELECT trunc(transaction_date, 'month') AS month,
           coalesce(sum(net_amount), 0) AS net,
           coalesce(sum(gross_amount), 0) AS gross,
           coalesce(sum(discount_amount), 0) AS discount,
           coalesce(sum(tax_amount), 0) AS tax,
           count(*) AS receipts
    FROM $fact_sales
    WHERE transaction_date BETWEEN start_date AND end_date
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(net, 1) OVER by_month AS net_before, lag(net, 12) OVER by_month AS net_year_before
    FROM months
    WINDOW by_month AS (ORDER BY month)
)
SELECT month,
       double(net) AS total_revenue,
       double(gross) AS gross_sales,
       double(discount) AS discounts,
       double(tax) AS tax_amount,
       receipts AS transaction_count,
       double(net_before) AS previous_month_revenue,
       try_divide(double(net - net_before), double(net_before)) * 100 AS mom_revenue_pct,
       double(net_year_before) AS prior_year_revenue,
       try_divide(double(net - net_year_before), double(net_year_before)) * 100 AS yoy_revenue_pct
FROM compared
ORDER BY month
