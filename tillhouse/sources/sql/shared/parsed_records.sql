-- include: declared
,
deliveries AS (SELECT DISTINCT delivery FROM csv_records),
parsed AS MATERIALIZED (
    SELECT *, fields IS NULL OR len(fields) > len(names) AS malformed
    FROM (
        SELECT *, string_split(header, ',') AS names,
               CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"\r\n]*),)+') THEN list_transform(
                   list_transform(
                       regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                       lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                   ),
                   lambda f: CASE WHEN f NOT IN (
                       '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
                       '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
                   ) THEN f END
               ) END AS fields
        FROM csv_records
        WHERE table_name IN (SELECT table_name FROM declarations)
    )
)
