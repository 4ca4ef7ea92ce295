line_sides AS (
    SELECT record_id, delivery,
           round_even(coalesce(max(number) FILTER (column_name = 'quantity')
                               * max(number) FILTER (column_name = 'unit_price'), 0) * 100, 0) / 100 AS expected_total,
           round_even(coalesce(max(number) FILTER (column_name = 'line_total'), 0) * 100, 0) / 100 AS actual_total,
           max(whole) FILTER (column_name = 'quantity') IS NOT NULL AS whole_quantity
    FROM cells WHERE table_name = 'sales_items' GROUP BY ALL
),
wrong_lines AS (SELECT * EXCLUDE (whole_quantity) FROM line_sides WHERE expected_total != actual_total)
