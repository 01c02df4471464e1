-- The current release of each cell.
SELECT * FROM hotel_releases
QUALIFY row_number() OVER (PARTITION BY date_key, region_key, market_key
                           ORDER BY published_at DESC, release_id DESC) = 1
