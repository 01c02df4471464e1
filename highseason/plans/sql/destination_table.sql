SELECT region_key, territory, region,
       row_number() OVER (PARTITION BY territory ORDER BY nights DESC, region_key)::INT AS position,
       nights, 100 * (nights / nullif(base_nights, 0) - 1) AS growth_pct, tourists, spend::DOUBLE AS spend_meur,
       per_tourist AS spend_per_tourist_eur, 100 * peak / nullif(nights, 0) AS peak_share_pct
FROM {{headline_sums}} WHERE region_key IN (SELECT region_key FROM stored_hotel WHERE date_key >= 201501)
