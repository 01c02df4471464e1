SELECT date_key, region_key, market_key, release_id, travellers, overnight_stays, versions, first_nights,
       100 * (overnight_stays / nullif(first_nights, 0) - 1) AS revision_pct
FROM {{current_releases}} JOIN (
    SELECT date_key, region_key, market_key, count(*) AS versions,
           max(overnight_stays) FILTER (version = 1) AS first_nights
    FROM {{release_history}} GROUP BY ALL
) USING (date_key, region_key, market_key)
