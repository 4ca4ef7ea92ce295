SELECT category_id, lower(trim(return_reason, E' \t\r\n')) AS reason, count(*) AS return_count,
       sum(return_quantity)::BIGINT AS returned_quantity,
       sum(if(lower(refund_status) = 'processed', refund_amount, 0))::DECIMAL(24, 2) AS processed_refunds,
       (sum(if(lower(trim(refund_status, E' \t\r\n')) = 'processed', refund_amount, 0))
        - processed_refunds)::DECIMAL(24, 2) AS missed_refunds,
       (sum(refund_amount) - processed_refunds - missed_refunds)::DECIMAL(24, 2) AS other_refunds
FROM product_returns JOIN products USING (product_id) GROUP BY 1, 2
