-- The stored hotel fact with one row per cell.
SELECT date_key, region_key, market_key, sum(travellers)::BIGINT AS travellers,
       sum(overnight_stays)::BIGINT AS overnight_stays
FROM stored_hotel GROUP BY ALL
