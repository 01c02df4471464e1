WITH keyed AS (SELECT row_number() OVER (ORDER BY territory, region, region_key) AS surrogate_key, * FROM regions)
SELECT own.surrogate_key, own.region_key, own.territory, own.region, own.is_island,
       total.surrogate_key AS total_surrogate_key
FROM keyed AS own LEFT JOIN keyed AS total ON total.region_key = own.total_key
