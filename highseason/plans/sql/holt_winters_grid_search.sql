WITH weights AS (
    SELECT [0.1, 0.3, 0.5, 0.7][range // 18 + 1]::DOUBLE AS alpha, [0.01, 0.1][range // 9 % 2 + 1]::DOUBLE AS beta,
           [0.1, 0.3, 0.5][range // 3 % 3 + 1]::DOUBLE AS gamma, [0.8, 0.9, 0.98][range % 3 + 1]::DOUBLE AS phi
    FROM range(72)
), fits AS (
    SELECT region_key, market_key, w, max(t) AS months, sum(e * e) AS error, arg_max(l, t) AS l, arg_max(b, t) AS b,
           arg_max(s, t) AS s
    FROM {{smoothing_steps}} GROUP BY region_key, market_key, w
    QUALIFY error <= min(error) OVER (PARTITION BY region_key, market_key) + 1e-9
)
SELECT region_key, market_key, months, w.alpha, w.beta, w.gamma, w.phi,
       exp(sqrt(error / (months - 12))) AS error_factor,
       list_sum(list_transform(s, lambda season, h: exp(l + w.phi * (1 - pow(w.phi, h)) / (1 - w.phi) * b + season)))
           AS next_year_nights
FROM fits QUALIFY row_number() OVER (PARTITION BY region_key, market_key ORDER BY w) = 1
