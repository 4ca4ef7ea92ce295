WITH
-- include: cells
,
-- include: constraints
SELECT * FROM unique_breaches
