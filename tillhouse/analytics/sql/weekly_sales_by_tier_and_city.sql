SELECT year(transaction_date) AS year, strftime(transaction_date, '%U')::BIGINT AS week_of_year,
       coalesce(nullif(lower(trim(c.loyalty_tier, E' \t\r\n')), ''), 'unknown') AS loyalty_tier,
       coalesce(nullif(lower(trim(c.city, E' \t\r\n')), ''), 'unknown') AS city,
       count(*) AS transaction_count, sum(net_amount)::DECIMAL(24, 2) AS total_revenue,
       sum(if(isodow(transaction_date) >= 6, net_amount, 0))::DECIMAL(24, 2) AS weekend_revenue
FROM sales_transactions LEFT JOIN customers c USING (customer_id)
WHERE year(transaction_date) IN (2023, 2024) GROUP BY ALL
