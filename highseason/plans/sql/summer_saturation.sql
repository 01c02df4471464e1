SELECT *, coalesce(peak_change_pct < 0 AND offpeak_change_pct > 0, false) AS saturated
FROM (
    SELECT region_key, territory, region, count_if(is_peak)::INT AS peak_months,
           count_if(NOT is_peak)::INT AS offpeak_months,
           100 * (sum(later) FILTER (is_peak) / nullif(sum(earlier) FILTER (is_peak), 0) - 1) AS peak_change_pct,
           100 * (sum(later) FILTER (NOT is_peak) / nullif(sum(earlier) FILTER (NOT is_peak), 0) - 1)
               AS offpeak_change_pct
    FROM (
        SELECT region_key, month BETWEEN 6 AND 9 AS is_peak, base.nights AS earlier, now.nights AS later
        FROM {{monthly_nights}} AS base JOIN {{monthly_nights}} AS now USING (region_key, month)
        WHERE base.year = 2025 AND now.year = 2026 AND base.nights IS NOT NULL AND now.nights IS NOT NULL
    ) JOIN regions USING (region_key) GROUP BY ALL
)
