SELECT region_key, market_key, date, nights, date_key IS NULL AS inserted
FROM (
    SELECT region_key, market_key, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM {{series_months}} GROUP BY region_key, market_key
) LEFT JOIN {{series_months}} USING (region_key, market_key, date)
