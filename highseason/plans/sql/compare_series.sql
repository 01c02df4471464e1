WITH series AS (FROM {{dashboard_months}} JOIN regions USING (region_key))
SELECT region_key, 'focus' AS role, region AS series_name, date, nights FROM series
UNION ALL SELECT regions.region_key, 'comparison', series.region, date, nights
FROM regions JOIN series ON series.region_key = regions.compare_key
