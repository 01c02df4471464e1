-- The Gini coefficient as half the mean absolute difference between months, over their mean.
SELECT region_key, territory, region, year,
       list_sum(list_transform(by_month, lambda a: list_sum(list_transform(by_month, lambda b: abs(a - b)))))
           / (24 * total) AS gini,
       list_position(by_month, most) AS busiest_month, 100 * most / total AS busiest_share_pct
FROM (
    SELECT region_key, year, list(nights ORDER BY month) AS by_month, sum(nights) AS total, max(nights) AS most
    FROM {{monthly_nights}} GROUP BY ALL HAVING count(nights) = 12 AND total > 0
) JOIN regions USING (region_key)
