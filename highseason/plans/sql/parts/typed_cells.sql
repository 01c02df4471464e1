-- The rows of all three exports, with what each cell means.
WITH raw AS (
    SELECT 'hotels' AS survey, * FROM hotel_export
    UNION ALL BY NAME SELECT 'arrivals' AS survey, * FROM arrivals_export
    UNION ALL BY NAME SELECT 'spending' AS survey, * FROM spending_export
), cells AS (
    SELECT *, regexp_replace(label, '^[0-9]{2}[\s\v\x{85}\p{Z}]+', '') AS clean_label FROM {{trimmed_cells}}
)
SELECT cells.*, known.region_key, (year(period_start) * 100 + month(period_start))::INT AS date_key,
       CASE coalesce(market, 'Total') WHEN 'Total' THEN 1 WHEN 'Residentes en España' THEN 2
            WHEN 'Residentes en el Extranjero' THEN 3 END AS market_key,
       CASE survey || '/' || metric_name
            WHEN 'hotels/Viajero' THEN 'travellers'
            WHEN 'hotels/Pernoctaciones' THEN 'overnight_stays'
            WHEN 'spending/Gasto total' THEN 'spend_meur'
            WHEN 'spending/Gasto medio por persona' THEN 'spend_per_tourist_eur'
            WHEN 'spending/Gasto medio diario por persona' THEN 'spend_per_day_eur'
            WHEN 'spending/Duración media de los viajes' THEN 'avg_stay_days' END AS measure
FROM cells LEFT JOIN region_labels AS known
    ON known.territory = cells.territory
    AND known.raw_label = coalesce(clean_label, CASE survey WHEN 'hotels' THEN 'Total Nacional' END)
