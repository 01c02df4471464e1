WITH hotel AS (FROM {{hotel_years}} WHERE year = 2025 AND has_nights), own AS (
    SELECT region_key, territory, region, total_key, nights, tourists, cents
    FROM hotel FULL JOIN (FROM {{international_years}} WHERE year = 2025) USING (region_key)
    JOIN regions USING (region_key)
)
SELECT own.region_key, territory, region, round_even(own.nights / 100000, 0) / 10 AS hotel_nights_m,
       round_even(tourists / 100000, 0) / 10 AS intl_tourists_m,
       round_even(cents / 10000000000, 0) / 10 AS intl_spend_bn_eur,
       round_even(1000 * own.nights / nullif(total.nights, 0), 0) / 10 AS share_nights_pct,
       row_number() OVER (PARTITION BY territory ORDER BY own.nights DESC, own.region_key)::INT AS position
FROM own LEFT JOIN hotel AS total ON total.region_key = own.total_key
