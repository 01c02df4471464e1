SELECT region_key, year, quarter, (sum(overnight_stays) FILTER (market_key = 1))::BIGINT AS hotel_nights,
       (sum(travellers) FILTER (market_key = 1))::BIGINT AS hotel_guests,
       hotel_nights / nullif(hotel_guests, 0) AS avg_nights_per_guest,
       sum(overnight_stays) FILTER (market_key = 3) / nullif(hotel_nights, 0) AS international_share
FROM {{hotel_rows}} GROUP BY region_key, year, quarter
