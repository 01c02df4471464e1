SELECT periodo AS raw_text, count(*) AS row_count, grain, period_start, date_key
FROM {{typed_cells}} WHERE periodo IS NOT NULL GROUP BY ALL
