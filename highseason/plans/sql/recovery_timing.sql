WITH spans AS (
    SELECT region_key, strftime(date + to_months(ahead), '%Y%m')::INT AS last_key, sum(nights)::BIGINT AS nights
    FROM (SELECT *, unnest(range(12))::INT AS ahead FROM {{monthly_nights}}) GROUP BY ALL HAVING count(nights) = 12
), troughs AS (
    SELECT region_key, base.nights AS base_nights, later.last_key AS trough_date_key,
           100 * later.nights / base.nights AS trough_index
    FROM spans AS base JOIN spans AS later USING (region_key)
    WHERE base.last_key = 201912 AND base.nights > 0 AND later.last_key > 201912
    QUALIFY row_number() OVER (PARTITION BY region_key ORDER BY later.nights, later.last_key) = 1
)
SELECT region_key, territory, region, base_nights, trough_date_key, trough_index,
       (SELECT min(last_key) FROM spans
        WHERE spans.region_key = troughs.region_key AND last_key > trough_date_key AND nights >= base_nights)
           AS recovered_date_key
FROM troughs JOIN regions USING (region_key)
