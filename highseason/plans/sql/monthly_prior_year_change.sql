SELECT region_key, date_key, nights AS hotel_nights, nights_prior_year,
       (nights - nights_prior_year) / nullif(nights_prior_year, 0) AS yoy
FROM {{monthly_nights}}
FULL JOIN (SELECT region_key, date_key + 100 AS date_key, nights AS nights_prior_year FROM {{monthly_nights}})
    USING (region_key, date_key)
WHERE date_key IN (SELECT date_key FROM stored_hotel)
