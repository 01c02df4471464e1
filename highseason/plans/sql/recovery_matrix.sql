SELECT * EXCLUDE (base),
       row_number() OVER (PARTITION BY territory ORDER BY index_2025 DESC, region_key)::INT AS position
FROM (
    SELECT region_key, territory, region, nullif(sum(nights) FILTER (year = 2019), 0) AS base,
           round_even(1000 * sum(nights) FILTER (year = 2020) / base, 0) / 10 AS index_2020,
           round_even(1000 * sum(nights) FILTER (year = 2023) / base, 0) / 10 AS index_2023,
           round_even(1000 * sum(nights) FILTER (year = 2025) / base, 0) / 10 AS index_2025
    FROM {{monthly_nights}} JOIN regions USING (region_key) WHERE year BETWEEN 2019 AND 2025
    GROUP BY region_key, territory, region
)
