-- Each configured region's sums for 2025 and 2019.
SELECT regions.*, hotel.has_nights, hotel.nights, hotel.peak, hotel.foreign_nights, base_hotel.nights AS base_nights,
       now.tourists, now.spend, now.cents, now.per_tourist,
       base.tourists AS base_tourists, base.cents AS base_cents, base.per_tourist AS base_per_tourist
FROM regions
LEFT JOIN (FROM {{hotel_years}} WHERE year = 2025) AS hotel USING (region_key)
LEFT JOIN (FROM {{hotel_years}} WHERE year = 2019) AS base_hotel USING (region_key)
LEFT JOIN (FROM {{international_years}} WHERE year = 2025) AS now USING (region_key)
LEFT JOIN (FROM {{international_years}} WHERE year = 2019) AS base USING (region_key)
