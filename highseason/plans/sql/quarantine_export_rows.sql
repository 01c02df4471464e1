SELECT territory, survey,
       CASE WHEN province IS NOT NULL THEN 'province'
            WHEN survey <> 'hotels' AND kind IS DISTINCT FROM 'Dato base' THEN 'other_data_type'
            WHEN region_key IS NULL THEN 'unknown_region'
            WHEN date_key IS NULL THEN 'bad_period'
            WHEN survey <> 'arrivals' AND measure IS NULL THEN 'unknown_metric'
            WHEN market_key IS NULL THEN 'unknown_market'
            WHEN value IS NULL THEN 'missing_value' ELSE 'ok' END AS outcome,
       count(*) AS row_count
FROM {{typed_cells}} GROUP BY ALL
