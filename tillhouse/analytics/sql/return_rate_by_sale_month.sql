WITH lines AS (
    SELECT i.item_id, date_trunc('month', transaction_date)::DATE AS sale_month, category_id, quantity,
           sum(return_quantity) AS back,
           sum(return_quantity) FILTER (return_date - transaction_date BETWEEN 0 AND 30) AS quickly
    FROM sales_items i
    JOIN sales_transactions t ON t.transaction_id = i.transaction_id
    JOIN products p ON p.product_id = i.product_id
    LEFT JOIN product_returns r ON r.item_id = i.item_id
    GROUP BY ALL
)
SELECT sale_month, category_id, sum(quantity)::BIGINT AS sold_quantity,
       coalesce(sum(back), 0)::BIGINT AS returned_quantity, coalesce(sum(quickly), 0)::BIGINT AS returned_within_30d,
       returned_quantity / nullif(sold_quantity, 0) * 100 AS return_rate_pct
FROM lines GROUP BY 1, 2
