SELECT region_key, market_key, horizon, strftime(date + INTERVAL 12 MONTH, '%Y%m')::INT AS date_key, nights AS forecast
FROM (
    SELECT region_key, market_key, horizon, (latest + to_months(horizon - 12))::DATE AS date
    FROM (SELECT region_key, market_key, max(date) AS latest, unnest(range(1, 13))::INT AS horizon
          FROM {{series_months}} GROUP BY region_key, market_key)
) LEFT JOIN {{series_months}} USING (region_key, market_key, date)
