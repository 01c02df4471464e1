WITH hotel AS (FROM {{hotel_rows}} JOIN regions USING (region_key)),
international AS (FROM stored_international JOIN regions USING (region_key)),
territories AS (SELECT territory FROM hotel UNION SELECT territory FROM international),
nulls AS (
    SELECT territory, 'hotel.travellers' AS subject FROM hotel WHERE travellers IS NULL
    UNION ALL SELECT territory, 'hotel.overnight_stays' FROM hotel WHERE overnight_stays IS NULL
    UNION ALL SELECT territory, 'international.tourists' FROM international WHERE tourists IS NULL
    UNION ALL SELECT territory, 'international.spend_meur' FROM international WHERE spend_meur IS NULL
    UNION ALL SELECT territory, 'international.spend_per_tourist_eur' FROM international
              WHERE spend_per_tourist_eur IS NULL
    UNION ALL SELECT territory, 'international.spend_per_day_eur' FROM international WHERE spend_per_day_eur IS NULL
    UNION ALL SELECT territory, 'international.avg_stay_days' FROM international WHERE avg_stay_days IS NULL
)
SELECT territory, 'rows' AS check_name, 'hotel' AS subject, count(date_key)::DOUBLE AS value
FROM territories LEFT JOIN hotel USING (territory) GROUP BY ALL
UNION ALL SELECT territory, 'rows', 'international', count(date_key)
FROM territories LEFT JOIN international USING (territory) GROUP BY ALL
UNION ALL SELECT territory, 'extent', 'first', min(date_key)
FROM territories LEFT JOIN hotel USING (territory) GROUP BY ALL
UNION ALL SELECT territory, 'extent', 'last', max(date_key)
FROM territories LEFT JOIN hotel USING (territory) GROUP BY ALL
UNION ALL SELECT territory, 'missing', subject, count(*) FROM nulls GROUP BY ALL
UNION ALL SELECT territory, 'max_gap', 'overnight_stays', max(relative_gap)
FROM territories JOIN regions USING (territory) LEFT JOIN {{market_means}} USING (region_key) GROUP BY ALL
UNION ALL (
    SELECT territory, 'months_in_year', year::TEXT, count(DISTINCT month) FROM hotel GROUP BY territory, year
    QUALIFY row_number() OVER (PARTITION BY territory ORDER BY year DESC) <= 4
)
