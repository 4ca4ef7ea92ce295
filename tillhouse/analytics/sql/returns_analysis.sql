WITH
-- include: activity_2024
SELECT * REPLACE (category_id::VARCHAR AS category_id) FROM category_activity ORDER BY revenue_impact DESC
