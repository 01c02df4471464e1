SELECT region_key, territory, region, year, month, nights,
       100 * nights / nullif(sum(nights) OVER whole_year, 0) AS share_pct,
       (count(*) OVER whole_year)::INT AS months_in_year
FROM {{monthly_nights}} JOIN regions USING (region_key) WINDOW whole_year AS (PARTITION BY region_key, year)
