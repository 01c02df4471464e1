SELECT question, region_key, item, unnest(map_keys(measures)) AS measure, unnest(map_values(measures)) AS value
FROM (
    SELECT 'national_share' AS question, region_key, 'all' AS item,
           MAP {'hotel_nights_m': hotel_nights_m, 'share_nights_pct': share_nights_pct,
                'intl_tourists_m': intl_tourists_m, 'share_spend_pct': share_spend_pct} AS measures
    FROM {{national_share}}
    UNION ALL SELECT 'seasonality_ranking', region_key, 'all',
           MAP {'peak_share_pct': peak_share_pct, 'peak_to_trough_ratio': peak_to_trough_ratio}
    FROM {{seasonality_ranking}}
    UNION ALL SELECT 'recovery_index', region_key, year::TEXT, MAP {'nights_index': nights_index}
    FROM {{recovery_index}}
    UNION ALL SELECT 'volume_vs_value', region_key, year::TEXT,
           MAP {'tourists_m': tourists_m, 'spend_meur': spend_meur, 'spend_per_tourist_eur': spend_per_tourist_eur}
    FROM {{volume_vs_value}}
    UNION ALL SELECT 'length_of_stay', region_key, market,
           MAP {'nights_m': nights_m, 'avg_nights_per_guest': avg_nights_per_guest}
    FROM {{length_of_stay}}
    UNION ALL SELECT 'recent_yoy', region_key, month_label, MAP {'nights': nights, 'yoy_pct': yoy_pct}
    FROM {{recent_yoy}}
    UNION ALL SELECT 'growth_by_month', region_key, month_name,
           MAP {'nights_base': nights_base, 'nights_current': nights_current, 'growth_pct': growth_pct}
    FROM {{growth_by_month}}
)
