WITH
-- include: cells
,
-- include: orphans
SELECT * FROM orphans
