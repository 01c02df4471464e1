-- The mean nights of each market per month and region.
SELECT date_key, region_key, avg(overnight_stays) FILTER (market_key = 1) AS all_guests,
       avg(overnight_stays) FILTER (market_key = 2) AS domestic,
       avg(overnight_stays) FILTER (market_key = 3) AS international,
       domestic + international - all_guests AS difference,
       CASE WHEN all_guests > 0 THEN abs(difference) / all_guests END AS relative_gap
FROM stored_hotel GROUP BY date_key, region_key
