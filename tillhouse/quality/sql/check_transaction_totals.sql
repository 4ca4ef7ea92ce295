SELECT transaction_id, store_id, transaction_date, total_amount, count(item_id) AS line_count,
       coalesce(sum(line_total), 0)::DECIMAL(24, 2) AS lines_total,
       (total_amount - lines_total)::DECIMAL(24, 2) AS difference
FROM sales_transactions LEFT JOIN sales_items USING (transaction_id)
GROUP BY 1, 2, 3, 4 HAVING total_amount != lines_total
