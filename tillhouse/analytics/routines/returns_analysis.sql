-- Units sold and returned, return rate and paid refunds of each category that has products.
CREATE OR REPLACE TEMPORARY FUNCTION $function(start_date DATE, end_date DATE)
RETURNS TABLE
RETURN
WITH movements AS (
    SELECT product_id, quantity AS units_out, 0L AS units_back, NULL AS paid
    FROM $fact_sales_item
    WHERE transaction_date BETWEEN start_date AND end_date
    UNION ALL
    SELECT product_id, 0L, return_quantity, if(refund_status RLIKE r'(?i)^processed\z', refund_amount, NULL)
    FROM $fact_returns
    WHERE return_date BETWEEN start_date AND end_date
),
by_product AS (
    SELECT product_id, sum(units_out) AS units_out, sum(units_back) AS units_back, sum(paid) AS paid
    FROM movements
    GROUP BY product_id
),
by_category AS (
    SELECT string(category_id) AS category_id,
           category_name,
           coalesce(sum(units_out), 0) AS sold_quantity,
           coalesce(sum(units_back), 0) AS returned_quantity,
           double(coalesce(sum(paid), 0)) AS revenue_impact
    FROM $dim_product LEFT JOIN by_product USING (product_id)
    GROUP BY ALL
)
SELECT category_id,
       category_name,
       sold_quantity,
       returned_quantity,
       try_divide(returned_quantity, sold_quantity) * 100 AS return_rate_pct,
       revenue_impact
FROM by_category
ORDER BY revenue_impact DESC, category_name NULLS LAST, try_cast(category_id AS decimal(20, 0)) NULLS LAST, category_id
