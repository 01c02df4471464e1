SELECT * EXCLUDE (gap), CASE WHEN gap IS NULL THEN 'incomplete' WHEN gap <= 1 THEN 'ok' ELSE 'mismatch' END AS status,
       CASE WHEN all_guests > 0 THEN gap / all_guests END AS relative_gap
FROM (
    SELECT date_key, region_key, max(overnight_stays) FILTER (market_key = 1) AS all_guests,
           max(overnight_stays) FILTER (market_key = 2) AS domestic,
           max(overnight_stays) FILTER (market_key = 3) AS international,
           abs(domestic + international - all_guests) AS gap
    FROM {{current_releases}} GROUP BY date_key, region_key
)
