-- The Holt-Winters state after each month t, for every row of an enclosing table "weights".
WITH RECURSIVE series AS (
    SELECT region_key, market_key, list(log_nights ORDER BY step) AS y
    FROM {{holdout_split}} GROUP BY ALL HAVING count(*) >= 24 AND count(log_nights) = count(*)
), state AS (
    SELECT region_key, market_key, y, unnest((SELECT list(weights) FROM weights)) AS w, 12 AS t, 0::DOUBLE AS e,
           list_avg(y[1:12]) AS l, (list_avg(y[13:24]) - list_avg(y[1:12])) / 12 AS b,
           list_transform(y[1:12], lambda value: value - list_avg(y[1:12])) AS s
    FROM series
    UNION ALL
    SELECT region_key, market_key, y, w, t + 1, miss, l + w.phi * b + w.alpha * miss,
           w.phi * b + w.alpha * w.beta * miss, list_append(s[2:12], s[1] + w.gamma * miss)
    FROM (SELECT *, y[t + 1] - (l + w.phi * b + s[1]) AS miss FROM state WHERE t < len(y))
)
SELECT * EXCLUDE (y) FROM state WHERE t > 12
