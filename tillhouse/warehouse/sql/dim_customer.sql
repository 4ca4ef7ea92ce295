WITH parsed AS (SELECT [phone] AS fields FROM customers),
-- include: readings
SELECT customers.* REPLACE (customer_id::VARCHAR AS customer_id, whole::VARCHAR AS phone)
FROM customers LEFT JOIN readings ON value = customers.phone
