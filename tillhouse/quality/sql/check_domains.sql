WITH
-- include: cells
,
-- include: constraints
SELECT delivery, table_name, column_name, value_count, misfits AS violations FROM column_counts
