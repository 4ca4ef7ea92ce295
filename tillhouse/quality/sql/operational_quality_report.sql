WITH
-- include: table_cells
,
-- include: table_gate
SELECT *, count(*) FILTER (violations > 0) OVER () AS issue_count FROM table_gate
