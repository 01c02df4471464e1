SELECT territory, market_key, count(*) AS cells, count(*) FILTER (overnight_stays > first_nights) AS revised_up,
       count(*) FILTER (overnight_stays < first_nights) AS revised_down,
       100 * sum(overnight_stays - first_nights) / nullif(sum(first_nights), 0) AS net_revision_pct,
       100 * sum(abs(overnight_stays - first_nights)) / nullif(sum(first_nights), 0) AS absolute_revision_pct
FROM {{stream_current_figures}} JOIN regions USING (region_key)
WHERE overnight_stays IS NOT NULL AND first_nights IS NOT NULL GROUP BY ALL
