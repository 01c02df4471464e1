SELECT region_key, territory, region, hotel_nights, hotel_nights / nullif(base.nights, 0) - 1 AS growth_vs_base,
       tourists, spend_per_tourist_eur, peak_season_share
FROM {{overview_report}} AS now LEFT JOIN (FROM {{hotel_years}} WHERE year = 2019) AS base USING (region_key)
WHERE now.year = 2025
