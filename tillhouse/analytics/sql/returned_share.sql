WITH
-- include: activity_2024
,
slices AS (
    SELECT category_id, category_name,
           row_number() OVER (ORDER BY revenue_impact DESC, category_name, category_id) AS slice_no,
           returned_quantity, 100 * returned_quantity / sum(returned_quantity) OVER () AS share_pct
    FROM category_activity WHERE returned_quantity > 0
)
SELECT *, coalesce(sum(share_pct) OVER (ORDER BY slice_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS start_pct,
       start_pct + share_pct AS end_pct
FROM slices
