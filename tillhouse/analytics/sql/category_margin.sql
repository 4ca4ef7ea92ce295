SELECT date_trunc('month', transaction_date)::DATE AS month, category_id, category_name, sum(quantity)::BIGINT AS units,
       sum(line_total)::DECIMAL(24, 2) AS gross_sales, sum(quantity * cost_price)::DECIMAL(24, 2) AS cost_of_goods,
       sum(coalesce(discount_amount::DOUBLE * line_total / nullif(basket_total, 0), 0)) AS allocated_discount,
       gross_sales - cost_of_goods - allocated_discount AS margin
FROM (SELECT *, sum(line_total) OVER (PARTITION BY transaction_id) AS basket_total FROM sales_items)
JOIN sales_transactions USING (transaction_id)
JOIN products USING (product_id)
LEFT JOIN categories USING (category_id)
GROUP BY 1, 2, 3
