WITH
-- include: cells
,
-- include: gate
,
-- include: constraints
,
amounts AS (
    SELECT record_id, delivery, table_name, max(id) FILTER (column_name = 'transaction_id') AS transaction_id,
           max(number::VARCHAR::DECIMAL(31, 10)) FILTER (column_name IN ('total_amount', 'line_total')) AS amount
    FROM cells WHERE table_name IN ('sales_transactions', 'sales_items') GROUP BY ALL
),
wrong_receipts AS (
    SELECT record_id, delivery FROM amounts LEFT JOIN (
        SELECT delivery, transaction_id, sum(amount) AS summed FROM amounts WHERE table_name = 'sales_items' GROUP BY ALL
    ) USING (delivery, transaction_id)
    WHERE table_name = 'sales_transactions' AND abs(amount - coalesce(summed, 0)) >= 0.01
)
SELECT *, count(*) FILTER (violations > 0) OVER (PARTITION BY delivery) AS issue_count
FROM (
    SELECT * FROM gate
    UNION ALL SELECT delivery, 'missing_value', table_name, column_name, gaps FROM column_counts WHERE mandatory
    UNION ALL SELECT delivery, 'domain', table_name, column_name, misfits FROM column_counts
    UNION ALL SELECT delivery, 'unique_key', table_name, column_name, violations FROM unique_breaches
    UNION ALL SELECT delivery, 'value_rule', table_name, rule_name, violations FROM rule_breaches
    UNION ALL SELECT delivery, 'transaction_total', 'sales_transactions', 'total_amount', count(record_id)
              FROM deliveries LEFT JOIN wrong_receipts USING (delivery) GROUP BY delivery
)
