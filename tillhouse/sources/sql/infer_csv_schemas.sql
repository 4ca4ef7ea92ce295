WITH
-- include: parsed_records
,
-- include: readings
SELECT delivery, table_name, column_name, count(*) AS record_count, count(*) - count(value) AS missing_count,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN count(value) = count(number) FILTER (NOT regexp_matches(value, '[.eE]')) THEN 'integer'
            WHEN count(value) = count(number) THEN 'double'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END AS inferred_type,
       max(length(value)) AS max_length
FROM (
    SELECT *, fields[list_position(names, column_name)] AS value
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM parsed WHERE NOT malformed)
) LEFT JOIN readings USING (value)
GROUP BY ALL
