-- Hotel sums per region and year with a row of any market.
SELECT region_key, year, bool_or(market_key = 1) AS has_nights,
       (sum(overnight_stays) FILTER (market_key = 1))::BIGINT AS nights,
       (sum(overnight_stays) FILTER (market_key = 1 AND month BETWEEN 6 AND 9))::BIGINT AS peak,
       (sum(overnight_stays) FILTER (market_key = 3))::BIGINT AS foreign_nights,
       count(DISTINCT month) AS months_with_row,
       count(DISTINCT month) FILTER (market_key = 1 AND overnight_stays IS NOT NULL) AS months_with_value
FROM {{hotel_rows}} GROUP BY ALL
