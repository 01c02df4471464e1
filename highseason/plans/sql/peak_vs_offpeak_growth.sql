SELECT *, 100 * (peak_current / nullif(peak_base, 0) - 1) AS peak_growth_pct,
       100 * (offpeak_current / nullif(offpeak_base, 0) - 1) AS offpeak_growth_pct
FROM (
    SELECT region_key, territory, region,
           (sum(nights) FILTER (year = 2019 AND month BETWEEN 6 AND 9))::BIGINT AS peak_base,
           (sum(nights) FILTER (year = 2025 AND month BETWEEN 6 AND 9))::BIGINT AS peak_current,
           (sum(nights) FILTER (year = 2019 AND month NOT BETWEEN 6 AND 9))::BIGINT AS offpeak_base,
           (sum(nights) FILTER (year = 2025 AND month NOT BETWEEN 6 AND 9))::BIGINT AS offpeak_current
    FROM {{monthly_nights}} JOIN regions USING (region_key) WHERE year IN (2019, 2025) GROUP BY ALL
)
