SELECT region_key, market_key, year, nights[1] AS m01, nights[2] AS m02, nights[3] AS m03, nights[4] AS m04,
       nights[5] AS m05, nights[6] AS m06, nights[7] AS m07, nights[8] AS m08, nights[9] AS m09, nights[10] AS m10,
       nights[11] AS m11, nights[12] AS m12, year_total
FROM (
    SELECT region_key, market_key, year, map_from_entries(list((month(date), nights))) AS nights,
           sum(nights)::BIGINT AS year_total
    FROM {{series_months}} GROUP BY ALL
)
