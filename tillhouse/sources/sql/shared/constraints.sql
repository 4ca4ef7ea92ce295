column_counts AS (
    SELECT d.delivery, k.table_name, k.column_name, k.mandatory, count(record_id) AS rows_checked,
           count(value) AS value_count, count(value) FILTER (NOT fits) AS misfits,
           count(record_id) FILTER (value IS NULL AND (named OR k.fallback IS NULL)) AS gaps
    FROM deliveries d JOIN declared k ON true
    LEFT JOIN cells c ON c.delivery = d.delivery AND c.table_name = k.table_name AND c.column_name = k.column_name
    GROUP BY ALL
),
unique_keys(table_name, key_name) AS (
    VALUES ('categories', 'category_name'), ('customers', 'email'), ('vouchers', 'voucher_code'),
           ('voucher_redemptions', 'voucher_id,transaction_id')
),
unique_values AS (
    SELECT record_id, delivery, table_name, list(part ORDER BY place) AS unique_value
    FROM (
        SELECT *, if(column_name LIKE '%_id', number_key, strip_accents(lower(value))) AS part
        FROM cells JOIN unique_keys USING (table_name)
        WHERE list_contains(string_split(key_name, ','), column_name)
    )
    GROUP BY ALL HAVING count(part) = count(*)
),
unique_breaches AS (
    SELECT d.delivery, k.table_name, key_name AS column_name, count(uses) AS repeated_keys,
           coalesce(sum(uses - 1), 0)::BIGINT AS violations
    FROM deliveries d JOIN unique_keys k ON true
    LEFT JOIN (
        SELECT delivery, table_name, unique_value, count(*) AS uses FROM unique_values GROUP BY ALL HAVING uses > 1
    ) u ON u.delivery = d.delivery AND u.table_name = k.table_name
    GROUP BY ALL
),
rules(table_name, rule_name) AS (
    VALUES ('products', 'unit_price'), ('products', 'cost_price'), ('products', 'stock_quantity'),
           ('sales_transactions', 'amounts'), ('sales_items', 'quantity'), ('sales_items', 'unit_price'),
           ('sales_items', 'line_total'), ('vouchers', 'dates'), ('product_returns', 'return_quantity'),
           ('product_returns', 'refund_amount')
),
broken_rules AS (
    SELECT record_id, delivery, table_name, rule_name, bool_or(cents < 0 OR kind = 'u32') AS also_in_cents
    FROM cells JOIN rules USING (table_name)
    WHERE (column_name = rule_name OR (rule_name = 'amounts' AND kind = 'm14'))
      AND (number < 0 OR (number = 0 AND kind = 'u32'))
    GROUP BY ALL
    UNION ALL
    SELECT record_id, delivery, table_name, 'dates', true FROM cells WHERE table_name = 'vouchers'
    GROUP BY record_id, delivery, table_name
    HAVING max(day) FILTER (column_name = 'valid_to') < max(day) FILTER (column_name = 'valid_from')
),
rule_breaches AS (
    SELECT delivery, table_name, rule_name, count(record_id) AS violations
    FROM (SELECT * FROM deliveries, rules) LEFT JOIN broken_rules USING (delivery, table_name, rule_name)
    GROUP BY ALL
)
