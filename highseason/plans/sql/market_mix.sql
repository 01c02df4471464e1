SELECT *, row_number() OVER (PARTITION BY territory ORDER BY international_share_pct DESC, region_key)::INT AS position
FROM (
    SELECT region_key, territory, region,
           round_even(1000 * sum(overnight_stays) FILTER (market_key = 3) / nullif(sum(overnight_stays), 0), 0) / 10
               AS international_share_pct,
           round_even(100 * sum(overnight_stays) FILTER (market_key = 3)
                      / nullif(sum(travellers) FILTER (market_key = 3), 0), 0) / 100 AS avg_nights_international,
           round_even(100 * sum(overnight_stays) FILTER (market_key = 2)
                      / nullif(sum(travellers) FILTER (market_key = 2), 0), 0) / 100 AS avg_nights_domestic
    FROM {{hotel_rows}} JOIN regions USING (region_key) WHERE year = 2025 AND market_key > 1 GROUP BY ALL
)
