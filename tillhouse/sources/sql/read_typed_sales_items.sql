WITH
-- include: parsed_records
,
-- include: readings
,
typed AS (
    SELECT record_id, delivery, place,
           CASE WHEN place <= 2 AND whole BETWEEN 0 AND 9223372036854775807 THEN whole
                WHEN place IN (3, 4) AND whole BETWEEN 0 AND 4294967295 THEN whole
                WHEN place = 5 AND abs(cents) < 1000000000000 THEN cents
                WHEN place = 6 AND abs(cents) < 100000000000000 THEN cents END::BIGINT AS n
    FROM (
        SELECT *, CASE WHEN len(fields) <= 6 THEN fields[place] END AS value
        FROM (SELECT *, unnest(range(1, 7)) AS place FROM parsed WHERE table_name = 'sales_items')
    ) LEFT JOIN readings USING (value)
)
SELECT record_id, delivery, max(n) FILTER (place = 1) AS item_id, max(n) FILTER (place = 2) AS transaction_id,
       max(n) FILTER (place = 3) AS product_id, max(n) FILTER (place = 4) AS quantity,
       (max(n) FILTER (place = 5) * 0.01)::DECIMAL(12, 2) AS unit_price,
       (max(n) FILTER (place = 6) * 0.01)::DECIMAL(14, 2) AS line_total, 6 - count(n) AS null_fields
FROM typed GROUP BY ALL
