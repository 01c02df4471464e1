SELECT territory, is_island, year, count(*) AS region_count, sum(nights)::BIGINT AS nights,
       100 * sum(peak) / nullif(sum(nights), 0) AS peak_share_pct,
       100 * sum(foreign_nights) / nullif(sum(nights), 0) AS international_share_pct,
       sum(tourists)::BIGINT AS tourists, 1e6 * sum(spend) / nullif(sum(tourists), 0) AS spend_per_tourist_eur
FROM {{hotel_years}} FULL JOIN {{international_years}} USING (region_key, year) JOIN regions USING (region_key)
WHERE total_key <> region_key GROUP BY ALL
