SELECT store_id, date_trunc('month', transaction_date)::DATE AS month, sum(net_amount)::DECIMAL(24, 2) AS total_revenue,
       sum(total_amount)::DECIMAL(24, 2) AS gross_sales, sum(discount_amount)::DECIMAL(24, 2) AS discounts,
       sum(tax_amount)::DECIMAL(24, 2) AS tax_amount, count(*) AS transaction_count
FROM sales_transactions GROUP BY ALL
