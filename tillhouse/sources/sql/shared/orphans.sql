orphans AS (
    SELECT record_id, column_name, delivery, table_name, parent_table, id AS orphan_value
    FROM cells child JOIN foreign_keys USING (table_name, column_name)
    WHERE id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM cells parent
        WHERE parent.place = 1 AND parent.table_name = parent_table AND parent.delivery = child.delivery
          AND parent.id = child.id
    )
)
