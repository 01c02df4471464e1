WITH cells AS (
    SELECT region_key, year, season, (sum(overnight_stays) FILTER (market_key = 1))::BIGINT AS nights,
           (sum(travellers) FILTER (market_key = 1))::BIGINT AS guests,
           sum(overnight_stays) FILTER (market_key = 3) AS foreign_nights,
           sum(tourists)::BIGINT AS tourists, sum(spend_meur)::DECIMAL(30, 8) AS spend_meur
    FROM (FROM {{hotel_rows}} UNION ALL BY NAME FROM {{international_rows}}) GROUP BY ALL
), earlier AS (
    SELECT region_key, year + 1 AS year, season, sum(nights)::BIGINT AS nights FROM {{monthly_nights}}
    WHERE date_key + 100 IN (SELECT date_key FROM stored_hotel UNION SELECT date_key FROM stored_international)
    GROUP BY ALL
)
SELECT own.region_key, territory, region, own.year, own.season, own.nights AS hotel_nights, own.guests AS hotel_guests,
       own.nights / nullif(own.guests, 0) AS avg_nights_per_guest,
       own.foreign_nights / nullif(own.nights, 0) AS international_share,
       base.nights AS nights_base, own.nights / nullif(base.nights, 0) - 1 AS growth_vs_base,
       earlier.nights AS nights_prior_year, own.nights / nullif(earlier.nights, 0) - 1 AS yoy,
       whole.peak / nullif(whole.nights, 0) AS peak_season_share, own.nights / nullif(whole.nights, 0) AS share_of_year,
       own.tourists, own.spend_meur, 1e6 * own.spend_meur / nullif(own.tourists, 0) AS spend_per_tourist_eur,
       own.nights / nullif(total.nights, 0) AS share_of_total
FROM cells AS own JOIN regions USING (region_key)
LEFT JOIN earlier USING (region_key, year, season)
LEFT JOIN {{hotel_years}} AS whole USING (region_key, year)
LEFT JOIN cells AS base ON base.region_key = own.region_key AND base.year = 2019 AND base.season = own.season
LEFT JOIN cells AS total ON total.region_key = total_key AND total.year = own.year AND total.season = own.season
