WITH latest AS (SELECT max(transaction_date) AS day FROM sales_transactions)
SELECT product_id, stock_quantity, coalesce(sold, 0)::BIGINT AS sold_qty, coalesce(back, 0)::BIGINT AS returned_qty,
       CASE WHEN sold_qty > returned_qty THEN stock_quantity * 90 / (sold_qty - returned_qty) END AS days_of_cover
FROM products
LEFT JOIN (
    SELECT product_id, sum(quantity) AS sold FROM sales_items JOIN sales_transactions USING (transaction_id)
    WHERE transaction_date > (SELECT day - 90 FROM latest) GROUP BY 1
) USING (product_id)
LEFT JOIN (
    SELECT product_id, sum(return_quantity) AS back FROM product_returns
    WHERE (SELECT day FROM latest) - return_date BETWEEN 0 AND 89 GROUP BY 1
) USING (product_id)
WHERE is_active
