SELECT territory, region_label, count(*) AS row_count, clean_label, region_key
FROM {{typed_cells}} WHERE region_label IS NOT NULL GROUP BY ALL
