SELECT territory, clean_label AS raw_label, min(region_key) AS region_key, min(known.raw_label) AS similar_to, row_count
FROM (
    SELECT territory, clean_label, sum(row_count)::BIGINT AS row_count
    FROM {{map_region_labels}} WHERE region_key IS NULL GROUP BY ALL
) JOIN region_labels AS known USING (territory)
WHERE lower(strip_accents(regexp_replace(clean_label, '[\s\v\x{85}\p{Z}]+', ' ', 'g')))
    = lower(strip_accents(trim(regexp_replace(known.raw_label, '[\s\v\x{85}\p{Z}]+', ' ', 'g'))))
GROUP BY territory, clean_label, row_count HAVING count(DISTINCT region_key) = 1
