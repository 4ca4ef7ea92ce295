WITH
-- include: cells
,
-- include: gate
,
-- include: inputs
,
refused AS (
    SELECT delivery FROM inputs WHERE status != 'ok'
    UNION SELECT delivery FROM gate WHERE violations > 0 AND check_name != 'line_total'
    UNION SELECT delivery FROM line_sides WHERE if(whole_quantity, expected_total, 0) != actual_total
),
wide AS MATERIALIZED (
    SELECT record_id, delivery, table_name, max(id) FILTER (column_name = 'category_id') AS category_id,
           max(id) FILTER (column_name = 'product_id') AS product_id,
           max(id) FILTER (column_name = 'transaction_id') AS transaction_id,
           max(value) FILTER (column_name IN ('category_name', 'refund_status')) AS text,
           max(whole) FILTER (column_name IN ('quantity', 'return_quantity')) AS units,
           max(number) FILTER (column_name = 'refund_amount') AS refund, year(max(day) FILTER (kind = 'date')) AS year
    FROM cells ANTI JOIN refused USING (delivery) GROUP BY ALL
),
sold AS (
    SELECT delivery, product_id, sum(units) AS sold FROM wide
    SEMI JOIN (FROM wide WHERE table_name = 'sales_transactions' AND year = 2024) USING (delivery, transaction_id)
    WHERE table_name = 'sales_items' GROUP BY ALL
),
returned AS (
    SELECT delivery, product_id, sum(units) AS returned, sum(refund) FILTER (lower(text) = 'processed') AS paid
    FROM wide WHERE table_name = 'product_returns' AND year = 2024 GROUP BY ALL
)
SELECT delivery, category_id, category_name, coalesce(sum(sold), 0)::BIGINT AS sold_quantity,
       coalesce(sum(returned), 0)::BIGINT AS returned_quantity,
       returned_quantity / nullif(sold_quantity, 0) * 100 AS return_rate_pct, coalesce(sum(paid), 0) AS revenue_impact
FROM (FROM wide WHERE table_name = 'products')
LEFT JOIN (
    SELECT delivery, category_id, text AS category_name FROM wide WHERE table_name = 'categories'
) USING (delivery, category_id)
LEFT JOIN sold USING (delivery, product_id)
LEFT JOIN returned USING (delivery, product_id)
GROUP BY 1, 2, 3
