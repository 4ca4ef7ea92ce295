WITH
-- include: cells
,
-- include: constraints
SELECT delivery, table_name, column_name, rows_checked, gaps AS violations FROM column_counts WHERE mandatory
