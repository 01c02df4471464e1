WITH yearly AS (
    SELECT region_key, territory, year, sum(overnight_stays) AS nights FROM {{hotel_view}}
    WHERE market = 'All guests' GROUP BY ALL
)
SELECT 2 AS statement_no, ['region_key', 'year', 'nights'] AS column_names, [region_key, year, nights]::VARCHAR[] AS cells
FROM yearly
UNION ALL
SELECT 3, ['region_key', 'year', 'tourists'], [region_key, year, sum(tourists)]::VARCHAR[]
FROM {{international_view}} GROUP BY region_key, year
UNION ALL
SELECT 4, ['territory', 'year', 'region_count'], [territory, year::VARCHAR, count(*)::VARCHAR]
FROM yearly GROUP BY territory, year
