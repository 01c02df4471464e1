SELECT date, year, month, season, territory, region, date_key, region_key, tourists, spend_meur,
       spend_per_tourist_eur, spend_per_day_eur, avg_stay_days
FROM {{international_rows}} JOIN regions USING (region_key)
