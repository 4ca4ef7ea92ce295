WITH
-- include: cells
SELECT record_id, column_name, delivery, table_name, NOT named AS defaulted,
       CASE WHEN NOT named THEN fallback::DOUBLE WHEN kind = 'boolean' THEN flag::DOUBLE ELSE number END AS final_value
FROM cells WHERE fallback IS NOT NULL
