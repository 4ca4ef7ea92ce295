WITH
-- include: merged_returns
SELECT date_trunc('month', return_date)::DATE AS month, category_id, category_name, count(*) AS return_count,
       coalesce(sum(return_quantity), 0)::BIGINT AS returned_quantity,
       coalesce(sum(refund_amount) FILTER (lower(refund_status) = 'processed'), 0)::DECIMAL(24, 2) AS revenue_impact
FROM merged_returns JOIN products USING (product_id) LEFT JOIN categories USING (category_id)
WHERE return_date IS NOT NULL GROUP BY ALL
