SELECT region_key, territory, region,
       row_number() OVER (PARTITION BY region_key ORDER BY now.nights / base.nights DESC, month)::INT AS position,
       month, season, 100 * (now.nights / base.nights - 1) AS growth_pct
FROM {{monthly_nights}} AS base JOIN {{monthly_nights}} AS now USING (region_key, month, season)
JOIN regions USING (region_key)
WHERE base.year = 2019 AND now.year = 2025 AND base.nights > 0 AND now.nights IS NOT NULL
QUALIFY position <= 3
