-- include: declared
,
table_cells AS (
    SELECT * FROM (
        SELECT 'categories' AS table_name, unnest([*COLUMNS(*)]) AS value, unnest(range(1, 4)) AS place
        FROM (SELECT COLUMNS(*)::VARCHAR FROM categories)
        UNION ALL SELECT 'products', unnest([*COLUMNS(*)]), unnest(range(1, 8))
        FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
        UNION ALL SELECT 'customers', unnest([*COLUMNS(*)]), unnest(range(1, 9))
        FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
        UNION ALL SELECT 'sales_transactions', unnest([*COLUMNS(*)]), unnest(range(1, 11))
        FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_transactions)
        UNION ALL SELECT 'sales_items', unnest([*COLUMNS(*)]), unnest(range(1, 7))
        FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_items)
        UNION ALL SELECT 'vouchers', unnest([*COLUMNS(*)]), unnest(range(1, 10))
        FROM (SELECT COLUMNS(*)::VARCHAR FROM vouchers)
        UNION ALL SELECT 'voucher_redemptions', unnest([*COLUMNS(*)]), unnest(range(1, 7))
        FROM (SELECT COLUMNS(*)::VARCHAR FROM voucher_redemptions)
        UNION ALL SELECT 'product_returns', unnest([*COLUMNS(*)]), unnest(range(1, 11))
        FROM (SELECT COLUMNS(*)::VARCHAR FROM product_returns)
    ) JOIN declared USING (table_name, place)
)
