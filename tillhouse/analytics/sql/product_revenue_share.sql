SELECT product_id, gross_sales, row_number() OVER w AS sales_rank,
       100 * gross_sales::DOUBLE / sum(gross_sales) OVER () AS share_pct,
       100 * (sum(gross_sales) OVER w)::DOUBLE / sum(gross_sales) OVER () AS cumulative_pct
FROM (SELECT product_id, sum(line_total)::DECIMAL(24, 2) AS gross_sales FROM sales_items GROUP BY 1)
WHERE gross_sales > 0
WINDOW w AS (ORDER BY gross_sales DESC, product_id)
