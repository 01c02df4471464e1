WITH covered AS (
    SELECT total_key, year, count(*) AS members, sum(nights)::BIGINT AS member_nights
    FROM {{hotel_years}} JOIN regions USING (region_key) WHERE has_nights AND total_key <> region_key GROUP BY ALL
)
SELECT covered.*, nights AS total_nights, nights - member_nights AS remainder,
       100 * member_nights / nullif(nights, 0) AS covered_pct, coalesce(remainder < 0, false) AS exceeds_total
FROM covered LEFT JOIN {{hotel_years}} AS total ON total.region_key = total_key AND total.year = covered.year
