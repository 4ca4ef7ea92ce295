declarations(table_name, spec) AS (
    VALUES
    ('categories', 'category_id u32, category_name text100, description text500 ?'),
    ('products', 'product_id u32, product_name text200, category_id u32, unit_price m12, cost_price m12, '
        || 'stock_quantity i32 =0, is_active boolean =1'),
    ('customers', 'customer_id u32, first_name text100, last_name text100, email text255, phone text30 ?, '
        || 'city text100 ?, registration_date date, loyalty_tier text30 ?'),
    ('sales_transactions', 'transaction_id u64, customer_id u32 ?, store_id u32, transaction_date date, '
        || 'transaction_time time, payment_method text30, total_amount m14, discount_amount m14 =0, '
        || 'tax_amount m14 =0, net_amount m14'),
    ('sales_items', 'item_id u64, transaction_id u64, product_id u32, quantity u32, unit_price m12, line_total m14'),
    ('vouchers', 'voucher_id u32, voucher_code text50, voucher_type text20, discount_value m12, '
        || 'min_purchase_amount m12 =0, max_discount_amount m12 ?, valid_from date, valid_to date, '
        || 'is_active boolean =1'),
    ('voucher_redemptions', 'redemption_id u64, voucher_id u32, transaction_id u64, customer_id u32, '
        || 'redemption_date date, discount_applied m14 =0'),
    ('product_returns', 'return_id u64, transaction_id u64, item_id u64, customer_id u32, product_id u32, '
        || 'return_date date, return_quantity u32, return_reason text100, refund_amount m14, refund_status text30')
),
declared AS (
    SELECT table_name, place, split_part(entry, ' ', 1) AS column_name, split_part(entry, ' ', 2) AS kind,
           entry NOT LIKE '%?' AS mandatory, nullif(split_part(entry, '=', 2), '') AS fallback
    FROM (
        SELECT table_name, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
        FROM (SELECT table_name, string_split(spec, ', ') AS entries FROM declarations)
    )
),
foreign_keys AS (
    SELECT child.table_name, child.column_name, parent.table_name AS parent_table
    FROM declared child JOIN declared parent ON parent.column_name = child.column_name
    WHERE parent.place = 1 AND child.place > 1
)
