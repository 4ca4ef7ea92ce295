-- Every distinct text, read as each type. A number is its significant digits times a power of ten.
numerals AS (
    SELECT value, trim(value, E' \t\r\n') AS bare,
           regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_numeral,
           regexp_extract(bare, '\.([0-9]*)', 1) AS fraction,
           ltrim(regexp_extract(bare, '^[+-]?([0-9]*)', 1) || fraction, '0') AS all_digits,
           rtrim(all_digits, '0') AS digits,
           CASE WHEN digits = '' THEN 0 ELSE
               greatest(least(coalesce(try_cast(regexp_extract(bare, '[eE](.*)', 1) AS DOUBLE), 0), 1e6), -1e6)::BIGINT
               - length(fraction) + length(all_digits) - length(digits) END AS power,
           is_numeral AND length(digits) + power <= 20 AS is_number,
           CASE WHEN bare LIKE '-%' THEN -1 ELSE 1 END AS sign,
           CASE WHEN is_number
                THEN ('0' || rpad(digits, greatest(length(digits) + power + 3, 0)::INT, '0'))::HUGEINT END AS mills
    FROM (SELECT unnest(fields) AS value FROM parsed UNION SELECT '0' UNION SELECT '1')
),
readings AS MATERIALIZED (
    SELECT value, bare,
           CASE WHEN is_number THEN sign * ('0' || digits || 'e' || greatest(power, -9000))::DOUBLE END AS number,
           CASE WHEN power >= 0 THEN sign * (mills // 1000) END AS whole,
           CASE WHEN is_number THEN if(digits = '', '0', sign || ':' || digits || 'e' || power) END AS number_key,
           sign * ((mills + 5) // 10) AS cents,
           CASE WHEN regexp_full_match(bare, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?') AND bare NOT LIKE '0000%'
                THEN try_cast(bare[1:10] AS DATE) END AS day,
           CASE WHEN lower(bare) IN ('true', '1', 'yes', 'y') THEN true
                WHEN lower(bare) IN ('false', '0', 'no', 'n') THEN false END AS flag,
           CASE WHEN regexp_full_match(value, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}') THEN value END AS clock
    FROM numerals
)
