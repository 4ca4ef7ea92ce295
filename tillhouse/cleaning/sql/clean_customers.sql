WITH
-- include: cells
SELECT record_id, delivery, max(id) FILTER (place = 1) AS customer_id, max(value) FILTER (place = 2) AS first_name,
       max(value) FILTER (place = 3) AS last_name, max(value) FILTER (place = 4) AS email,
       max(whole::VARCHAR) FILTER (place = 5) AS phone, max(value) FILTER (place = 6) AS city,
       max(day) FILTER (place = 7) AS registration_date, max(value) FILTER (place = 8) AS loyalty_tier
FROM cells WHERE table_name = 'customers' GROUP BY ALL
