-- The rows of an enclosing table "raw" with trimmed labels, their period and their number.
WITH trimmed AS (
    SELECT *, clean[1] AS label, clean[2] AS province, clean[3] AS kind, clean[4] AS metric_name, clean[5] AS market,
           clean[6] AS code, clean[7] AS figure, replace(clean[7], '.', '') AS digits
    FROM (
        SELECT *, list_transform([region_label, province_label, data_type, metric, residence, periodo, total],
                   lambda cell: regexp_replace(cell, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS clean
        FROM raw
    )
), graded AS (
    SELECT *, CASE WHEN code LIKE '0000%' THEN 'invalid'
                   WHEN regexp_full_match(code, '\d{4}M(0[1-9]|10|11|12)') THEN 'month'
                   WHEN regexp_full_match(code, '\d{4}T[1-4]') THEN 'quarter'
                   WHEN regexp_full_match(code, '\d{4}') THEN 'year' ELSE 'invalid' END AS grain
    FROM trimmed
)
SELECT *,
       CASE grain WHEN 'month' THEN make_date(code[1:4]::INT, code[6:7]::INT, 1)
                  WHEN 'quarter' THEN make_date(code[1:4]::INT, 3 * code[6]::INT - 2, 1)
                  WHEN 'year' THEN make_date(code::INT, 1, 1) END AS period_start,
       CASE WHEN regexp_full_match(digits, '[+-]?\d*,?\d*') AND regexp_matches(digits, '\d')
            THEN try_cast(replace(digits, ',', '.') AS DECIMAL(20, 8)) END AS value
FROM graded
