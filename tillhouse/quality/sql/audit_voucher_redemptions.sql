SELECT * FROM (
    SELECT redemption_id,
           unnest(CASE WHEN t.transaction_id IS NULL OR v.voucher_id IS NULL THEN ['unknown_reference'] ELSE [
               CASE WHEN redemption_date NOT BETWEEN valid_from AND valid_to THEN 'outside_validity' END,
               CASE WHEN total_amount < min_purchase_amount THEN 'below_minimum' END,
               CASE WHEN discount_applied > max_discount_amount THEN 'above_cap' END,
               CASE WHEN r.customer_id != t.customer_id THEN 'wrong_customer' END
           ] END) AS problem,
           r.voucher_id, discount_applied
    FROM voucher_redemptions r
    LEFT JOIN vouchers v ON v.voucher_id = r.voucher_id
    LEFT JOIN sales_transactions t ON t.transaction_id = r.transaction_id
) WHERE problem IS NOT NULL
