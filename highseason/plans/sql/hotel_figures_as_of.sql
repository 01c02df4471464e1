SELECT date_key, region_key, market_key, known.release_id, known.travellers, known.overnight_stays,
       latest.overnight_stays AS current_nights,
       known.overnight_stays IS DISTINCT FROM latest.overnight_stays AS revised_since
FROM hotel_releases AS known JOIN {{current_releases}} AS latest USING (date_key, region_key, market_key)
WHERE known.received_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY date_key, region_key, market_key
                           ORDER BY known.published_at DESC, known.release_id DESC) = 1
