SELECT region_key, market_key, year, count(*)::INT AS months_scored, 100 * avg(abs(forecast - nights) / nights) AS mape
FROM {{series_months}}
JOIN (SELECT region_key, market_key, date_key + 100 AS date_key, nights AS forecast FROM {{series_months}})
    USING (region_key, market_key, date_key)
WHERE nights > 0 AND forecast IS NOT NULL GROUP BY ALL
