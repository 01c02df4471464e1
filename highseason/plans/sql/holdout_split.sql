SELECT region_key, market_key, strftime(date, '%Y%m')::INT AS date_key,
       row_number() OVER (PARTITION BY region_key, market_key ORDER BY date)::INT AS step,
       CASE WHEN row_number() OVER (PARTITION BY region_key, market_key ORDER BY date DESC) <= 12
            THEN 'test' ELSE 'train' END AS split,
       nights, CASE WHEN nights > 0 THEN ln(nights) END AS log_nights
FROM (
    SELECT region_key, market_key, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM {{series_months}} WHERE date_key >= 202204 GROUP BY region_key, market_key
) LEFT JOIN {{series_months}} USING (region_key, market_key, date)
