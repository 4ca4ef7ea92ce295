-- include: parsed_records
,
-- include: readings
,
cells AS MATERIALIZED (
    SELECT *, CASE WHEN integer_mode THEN whole::VARCHAR ELSE value END AS id,
           coalesce(CASE kind
               WHEN 'u32' THEN whole BETWEEN 0 AND 4294967295
               WHEN 'u64' THEN whole BETWEEN 0 AND 18446744073709551615
               WHEN 'i32' THEN whole BETWEEN -2147483648 AND 2147483647
               WHEN 'm12' THEN abs(cents) < 1000000000000
               WHEN 'm14' THEN abs(cents) < 100000000000000
               WHEN 'date' THEN day IS NOT NULL
               WHEN 'time' THEN clock IS NOT NULL
               WHEN 'boolean' THEN flag IS NOT NULL
               ELSE length(value) <= try_cast(kind[5:] AS INT) END, false) AS fits
    FROM (
        SELECT *, coalesce(bool_and(CASE WHEN number IS NOT NULL THEN whole IS NOT NULL END)
                           OVER (PARTITION BY delivery, table_name, column_name), false) AS integer_mode
        FROM (
            SELECT record_id, delivery, line, declared.*, list_contains(names, column_name) AS named,
                   fields[list_position(names, column_name)] AS value
            FROM parsed JOIN declared USING (table_name)
            WHERE NOT malformed
        ) LEFT JOIN readings USING (value)
    )
)
