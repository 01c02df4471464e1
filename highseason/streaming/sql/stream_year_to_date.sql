WITH figures AS (
    SELECT region_key, date_key // 100 AS year, date_key % 100 AS month, release_id,
           CASE WHEN release_id IS NULL THEN nights ELSE overnight_stays END AS nights
    FROM (FROM {{current_releases}} WHERE market_key = 1) FULL JOIN {{monthly_nights}} USING (region_key, date_key)
)
SELECT region_key, year, count(release_id)::INT AS released_months, count(nights)::INT AS months,
       sum(nights)::BIGINT AS nights,
       100 * sum(nights) FILTER (month BETWEEN 6 AND 9) / nullif(sum(nights), 0) AS peak_share_pct
FROM figures GROUP BY ALL HAVING count(release_id) > 0
