SELECT region_key, territory, region, is_island, year, season, foreign_nights, tourists,
       foreign_nights / nullif(tourists, 0) AS hotel_nights_per_tourist
FROM (SELECT region_key, year, season, sum(overnight_stays)::BIGINT AS foreign_nights
      FROM {{hotel_rows}} WHERE market_key = 3 AND NOT is_covid_period GROUP BY ALL)
JOIN (SELECT region_key, year, season, sum(tourists)::BIGINT AS tourists
      FROM {{international_rows}} WHERE NOT is_covid_period GROUP BY ALL) USING (region_key, year, season)
JOIN regions USING (region_key)
