WITH
-- include: table_cells
,
-- include: table_gate
,
column_counts AS (
    SELECT table_name, column_name, k.mandatory, count(c.place) - count(value) AS gaps,
           count(*) FILTER (CASE
               WHEN k.kind = 'u32' THEN value::HUGEINT NOT BETWEEN 0 AND 4294967295
               WHEN k.kind = 'u64' THEN value::HUGEINT < 0
               WHEN k.kind = 'i32' THEN value::HUGEINT NOT BETWEEN -2147483648 AND 2147483647
               WHEN k.kind = 'time' THEN NOT regexp_full_match(value, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
               WHEN k.kind LIKE 'text%' THEN length(value) > k.kind[5:]::INT END) AS misfits
    FROM declared k LEFT JOIN table_cells c USING (table_name, column_name)
    GROUP BY ALL
),
findings AS (
    SELECT * FROM table_gate
    UNION ALL SELECT 'missing_value', table_name, column_name, gaps FROM column_counts WHERE mandatory
    UNION ALL SELECT 'domain', table_name, column_name, misfits FROM column_counts
    UNION ALL SELECT 'unique_key', table_name, column_name, count(value) - count(DISTINCT strip_accents(lower(value)))
              FROM declared LEFT JOIN table_cells USING (table_name, column_name)
              WHERE column_name IN ('category_name', 'email', 'voucher_code') GROUP BY ALL
    UNION ALL SELECT 'unique_key', 'voucher_redemptions', 'voucher_id,transaction_id',
                     count(*) - count(DISTINCT (voucher_id, transaction_id)) FROM voucher_redemptions
    UNION ALL SELECT 'value_rule', table_name, column_name,
                     count(*) FILTER (try_cast(value AS DOUBLE) < if(k.kind = 'u32', 1, 0))
              FROM declared k LEFT JOIN table_cells USING (table_name, column_name)
              WHERE column_name SIMILAR TO '.*price|.*quantity|line_total|refund_amount' GROUP BY ALL
    UNION ALL SELECT 'value_rule', 'sales_transactions', 'amounts', count(*) FROM sales_transactions
              WHERE total_amount < 0 OR discount_amount < 0 OR tax_amount < 0 OR net_amount < 0
    UNION ALL SELECT 'value_rule', 'vouchers', 'dates', count(*) FROM vouchers WHERE valid_to < valid_from
    UNION ALL SELECT 'transaction_total', 'sales_transactions', 'total_amount', count(*) FROM sales_transactions t
              WHERE total_amount != (
                  SELECT coalesce(sum(line_total), 0) FROM sales_items i WHERE i.transaction_id = t.transaction_id
              )
)
SELECT *, count(*) FILTER (violations > 0) OVER () AS issue_count FROM findings
