SELECT region_key, territory, region, strftime(max(latest), '%b %Y') AS latest_month,
       coalesce(list(year ORDER BY year DESC) FILTER (selectable), []) AS complete_years,
       max(year) FILTER (selectable) AS default_year
FROM (
    SELECT region_key, year, max(date) AS latest, count(*) = 12 AND year NOT IN (2020, 2021) AS selectable
    FROM {{dashboard_months}} GROUP BY region_key, year
) JOIN regions USING (region_key) GROUP BY ALL
