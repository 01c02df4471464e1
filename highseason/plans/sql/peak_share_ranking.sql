SELECT region_key, territory, region, year, round_even(1000 * peak / nullif(nights, 0), 0) / 10 AS peak_share_pct,
       row_number() OVER (PARTITION BY territory, year ORDER BY peak / nullif(nights, 0) DESC, region_key)::INT
           AS position
FROM {{hotel_years}} JOIN regions USING (region_key) WHERE has_nights
