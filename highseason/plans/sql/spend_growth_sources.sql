SELECT region_key, territory, region, (cents - base_cents) / 1e8 AS change_meur,
       (tourists - base_tourists) * (per_tourist + base_per_tourist) / 2e6 AS from_volume_meur,
       change_meur - from_volume_meur AS from_value_meur
FROM {{headline_sums}} WHERE tourists > 0 AND base_tourists > 0 AND change_meur IS NOT NULL
