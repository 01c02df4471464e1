SELECT own.region_key, own.date_key, own.nights AS hotel_nights, total.nights AS total_nights,
       own.nights / nullif(total.nights, 0) AS share_of_total
FROM {{monthly_nights}} AS own JOIN regions USING (region_key)
LEFT JOIN {{monthly_nights}} AS total ON total.region_key = total_key AND total.date_key = own.date_key
