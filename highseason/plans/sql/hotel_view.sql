SELECT date, year, month, month_name, season, region_key, territory, region,
       ['All guests', 'Domestic', 'International'][market_key] AS market, travellers, overnight_stays
FROM {{hotel_rows}} JOIN regions USING (region_key)
