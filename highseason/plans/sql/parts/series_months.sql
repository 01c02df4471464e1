-- Overnight stays per series and month with a row.
SELECT region_key, market_key, date_key, date, year, sum(overnight_stays)::BIGINT AS nights
FROM {{hotel_rows}} GROUP BY ALL
