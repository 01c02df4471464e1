WITH weights AS (SELECT 0.3::DOUBLE AS alpha, 0.1::DOUBLE AS beta, 0.3::DOUBLE AS gamma, 0.9::DOUBLE AS phi)
SELECT region_key, market_key, date_key, nights, exp(log_nights - e) AS fitted, exp(l) AS level,
       exp(b) AS trend_factor, exp(s[12]) AS season_factor
FROM (SELECT *, t AS step FROM {{smoothing_steps}}) JOIN {{holdout_split}} USING (region_key, market_key, step)
