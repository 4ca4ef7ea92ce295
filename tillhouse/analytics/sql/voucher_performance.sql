SELECT voucher_id, voucher_code, count(redemption_id) AS redemption_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(discount_applied), 0)::DECIMAL(24, 2) AS discount_given,
       coalesce(any_value(revenue), 0)::DECIMAL(24, 2) AS attached_revenue,
       attached_revenue::DOUBLE / nullif(discount_given, 0) AS revenue_per_discount
FROM vouchers
LEFT JOIN voucher_redemptions USING (voucher_id)
LEFT JOIN (
    SELECT voucher_id, sum(net_amount) AS revenue
    FROM (SELECT DISTINCT voucher_id, transaction_id FROM voucher_redemptions)
    JOIN sales_transactions USING (transaction_id) GROUP BY 1
) USING (voucher_id)
GROUP BY 1, 2
