SELECT region_key, market_key, min(date_key) AS first_date_key, max(date_key) AS last_date_key,
       count(*)::INT AS months_present,
       (date_diff('month', min(date), max(date)) + 1 - count(*))::INT AS months_missing,
       coalesce(max(date_diff('month', earlier, date)) - 1, 0)::INT AS longest_gap,
       (count(*) - count(nights))::INT AS null_months, (count(*) FILTER (nights = 0))::INT AS zero_months
FROM (SELECT *, lag(date) OVER (PARTITION BY region_key, market_key ORDER BY date) AS earlier FROM {{series_months}})
GROUP BY ALL
