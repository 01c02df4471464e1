SELECT release_id, date_key, region_key, market_key, (row_number() OVER cell)::INT AS version,
       published_at AS valid_from, lead(published_at) OVER cell AS valid_to, travellers, overnight_stays,
       overnight_stays - lag(overnight_stays) OVER cell AS nights_change
FROM (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(published_at)) AS published_at) FROM hotel_releases)
WINDOW cell AS (PARTITION BY date_key, region_key, market_key ORDER BY published_at, release_id)
