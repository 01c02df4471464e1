SELECT date_key, region_key, market_key, travellers, overnight_stays, release_id FROM {{current_releases}}
UNION ALL SELECT *, NULL FROM {{stored_cells}} ANTI JOIN hotel_releases USING (date_key, region_key, market_key)
