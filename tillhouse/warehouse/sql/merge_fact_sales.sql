WITH
-- include: merged_sales
SELECT * RENAME (total_amount AS gross_amount, change_id AS last_change_id) FROM merged_sales
