WITH kept AS (
    SELECT region_key, market_key, measure, year(period_start)::INT AS year, grain, month(period_start) AS first
    FROM {{typed_cells}}
    WHERE survey = 'hotels' AND province IS NULL AND region_key IS NOT NULL AND date_key IS NOT NULL
      AND measure IS NOT NULL AND market_key IS NOT NULL
), covered AS (
    SELECT *, count(DISTINCT grain) OVER (PARTITION BY region_key, market_key, measure, year, month) AS grains
    FROM (
        SELECT *, first + unnest(range(CASE grain WHEN 'month' THEN 1 WHEN 'quarter' THEN 3 ELSE 12 END)) AS month
        FROM kept
    )
)
SELECT region_key, market_key, measure, year, count(*) FILTER (grain = 'month') AS month_rows,
       count(*) FILTER (grain = 'quarter' AND month = first) AS quarter_rows,
       count(*) FILTER (grain = 'year' AND month = first) AS year_rows,
       (count(DISTINCT month) FILTER (grains > 1))::INT AS overlapping_months
FROM covered GROUP BY ALL HAVING quarter_rows + year_rows > 0
