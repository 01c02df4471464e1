SELECT region_key, territory, region, count(*)::INT AS years_used, min(year) AS first_year, max(year) AS last_year,
       arg_min(100 * peak / nights, year) AS first_share_pct, arg_max(100 * peak / nights, year) AS last_share_pct,
       round(regr_slope(100 * peak / nights, year), 6) + 0 AS slope_points
FROM {{hotel_years}} JOIN regions USING (region_key)
WHERE year >= 2015 AND year NOT IN (2020, 2021) AND months_with_value = 12 AND nights > 0
GROUP BY ALL HAVING count(*) >= 2
