SELECT total AS raw_text, count(*) AS row_count,
       CASE WHEN figure IN ('', '.', '..', 'nan') THEN 'missing' WHEN value IS NULL THEN 'invalid' ELSE 'ok' END
           AS status, value
FROM {{typed_cells}} WHERE total IS NOT NULL GROUP BY ALL
