-- The months of each region's dashboard.
SELECT region_key, date, year, month, (sum(overnight_stays) FILTER (market_key = 1))::BIGINT AS nights,
       (sum(overnight_stays) FILTER (market_key = 3))::BIGINT AS nights_intl
FROM {{hotel_rows}} WHERE year >= 2015 GROUP BY ALL
