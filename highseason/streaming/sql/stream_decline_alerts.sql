SELECT region_key, territory, region, now.date_key, overnight_stays AS nights, earlier.nights AS nights_prior_year,
       100 * (overnight_stays / earlier.nights - 1) AS yoy_pct, month BETWEEN 6 AND 9 AS is_peak
FROM {{current_releases}} AS now JOIN regions USING (region_key) JOIN {{monthly_nights}} AS earlier USING (region_key)
WHERE market_key = 1 AND earlier.date_key = now.date_key - 100 AND earlier.nights > 0
  AND overnight_stays < earlier.nights
