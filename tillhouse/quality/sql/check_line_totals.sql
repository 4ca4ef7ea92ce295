WITH
-- include: cells
,
-- include: wrong_lines
SELECT * FROM wrong_lines
