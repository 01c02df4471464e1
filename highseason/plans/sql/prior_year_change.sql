SELECT region_key, year, nights AS hotel_nights, nights_prior_year,
       (nights - nights_prior_year) / nullif(nights_prior_year, 0) AS yoy
FROM {{hotel_years}} LEFT JOIN (
    SELECT region_key, year + 1 AS year, sum(nights)::BIGINT AS nights_prior_year FROM {{monthly_nights}}
    WHERE date_key + 100 IN (SELECT date_key FROM stored_hotel UNION SELECT date_key FROM stored_international)
    GROUP BY ALL
) USING (region_key, year)
WHERE has_nights
