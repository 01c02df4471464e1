SELECT region_key, year, season, hotel_nights, hotel_nights / nullif(nights, 0) AS share_of_year,
       peak / nullif(nights, 0) AS peak_season_share
FROM (SELECT region_key, year, season, sum(nights)::BIGINT AS hotel_nights FROM {{monthly_nights}} GROUP BY ALL)
JOIN {{hotel_years}} USING (region_key, year)
