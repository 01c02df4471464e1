SELECT * FROM {{market_means}} WHERE round(abs(difference), 6) > 1
