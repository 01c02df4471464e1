-- Nights of all guests per region and month.
SELECT region_key, date_key, date, year, month, month_name, season, sum(overnight_stays)::BIGINT AS nights
FROM {{hotel_rows}} WHERE market_key = 1 GROUP BY ALL
