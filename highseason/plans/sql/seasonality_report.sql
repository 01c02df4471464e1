SELECT region_key, territory, region, month, now.month_name, now.season,
       now.nights / nullif(sum(now.nights) OVER (PARTITION BY region_key), 0) AS share_of_year,
       now.nights / nullif(base.nights, 0) - 1 AS growth_vs_base
FROM {{monthly_nights}} AS now JOIN regions USING (region_key)
LEFT JOIN (FROM {{monthly_nights}} WHERE year = 2019) AS base USING (region_key, month)
WHERE now.year = 2025
