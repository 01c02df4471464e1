WITH seasons AS (SELECT region_key, year, season, sum(nights)::BIGINT AS nights FROM {{monthly_nights}} GROUP BY ALL)
SELECT region_key, own.year, season, own.nights AS hotel_nights, base.nights AS nights_base,
       own.nights / nullif(base.nights, 0) - 1 AS growth_vs_base
FROM seasons AS own LEFT JOIN (FROM seasons WHERE year = 2019) AS base USING (region_key, season)
