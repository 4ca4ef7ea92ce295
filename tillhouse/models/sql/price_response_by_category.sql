SELECT category_id, count(*) AS line_count,
       CASE WHEN count(*) >= 30 AND max(x) - min(x) >= 0.01 THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN count(*) >= 30 AND max(x) - min(x) >= 0.01 THEN regr_intercept(y, x) END AS intercept
FROM (
    SELECT category_id, ln(i.unit_price::DOUBLE / p.unit_price) AS x, ln(quantity) AS y
    FROM sales_items i JOIN products p USING (product_id)
    WHERE quantity > 0 AND i.unit_price > 0 AND p.unit_price > 0
)
GROUP BY 1
