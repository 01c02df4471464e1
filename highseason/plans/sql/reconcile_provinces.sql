SELECT region_key, date_key, market_key, measure, count(DISTINCT province) AS provinces,
       count(province) FILTER (value IS NULL) AS missing_values,
       (sum(value) FILTER (province IS NOT NULL))::DECIMAL(30, 8) AS province_sum,
       (sum(value) FILTER (province IS NULL))::DECIMAL(30, 8) AS region_value,
       (province_sum - region_value)::DECIMAL(30, 8) AS difference
FROM {{typed_cells}}
WHERE survey = 'hotels' AND region_key IS NOT NULL AND date_key IS NOT NULL AND measure IS NOT NULL
  AND market_key IS NOT NULL AND province IS DISTINCT FROM ''
GROUP BY region_key, date_key, market_key, measure HAVING count(province) > 0
