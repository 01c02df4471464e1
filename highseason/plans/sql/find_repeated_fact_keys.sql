SELECT 'hotel' AS fact_name, date_key, region_key, market_key, count(*) AS row_count,
       count(DISTINCT fact) AS versions
FROM stored_hotel AS fact GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'international', date_key, region_key, 0, count(*), count(DISTINCT fact)
FROM stored_international AS fact GROUP BY ALL HAVING count(*) > 1
