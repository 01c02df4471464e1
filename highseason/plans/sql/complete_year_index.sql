SELECT region_key, territory, region, own.year, 100 * own.tourists / nullif(base.tourists, 0) AS tourists_index,
       100 * own.cents / nullif(base.cents, 0) AS spend_index,
       100 * own.per_tourist / nullif(base.per_tourist, 0) AS per_tourist_index
FROM {{international_years}} AS own JOIN regions USING (region_key)
LEFT JOIN (FROM {{international_years}} WHERE year = 2019) AS base USING (region_key)
WHERE own.month_rows = 12
