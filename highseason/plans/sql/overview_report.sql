SELECT region_key, territory, region, year, nights AS hotel_nights, tourists, spend::DOUBLE AS spend_meur,
       per_tourist AS spend_per_tourist_eur, peak / nullif(nights, 0) AS peak_season_share
FROM {{hotel_years}} FULL JOIN {{international_years}} USING (region_key, year) JOIN regions USING (region_key)
