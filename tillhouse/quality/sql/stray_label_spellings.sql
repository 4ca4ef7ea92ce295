WITH
-- include: table_cells
SELECT table_name, column_name, value AS spelling,
       first(value) OVER (
           PARTITION BY column_name, lower(trim(value, e' \t\r\n')) ORDER BY count(*) DESC, value
       ) AS usual_spelling,
       count(*) AS row_count
FROM table_cells
WHERE column_name IN ('city', 'loyalty_tier', 'payment_method', 'return_reason', 'refund_status')
GROUP BY table_name, column_name, value
QUALIFY spelling != usual_spelling
