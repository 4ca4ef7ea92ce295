WITH
-- include: activity_2024
SELECT *, returned_qty / nullif(sold_qty, 0) * 100 AS return_rate_pct FROM activity
