SELECT region_key, context.territory, context.region, hotel_nights_m, share_nights_pct, peak_share_pct, index_2025,
       peak_growth_pct, offpeak_growth_pct, tourists_index, spend_index, international_share_pct
FROM {{region_context}} AS context
LEFT JOIN (FROM {{peak_share_ranking}} WHERE year = 2025) USING (region_key)
LEFT JOIN {{recovery_matrix}} USING (region_key)
LEFT JOIN {{peak_vs_offpeak_growth}} USING (region_key)
LEFT JOIN (FROM {{value_volume_index}} WHERE year = 2025) USING (region_key)
LEFT JOIN {{market_mix}} USING (region_key)
