SELECT own.region_key, territory, region, own.nights,
       100 * (own.nights / nullif(base_nights, 0) - 1) AS nights_growth_pct,
       tourists, 100 * (tourists / nullif(base_tourists, 0) - 1) AS tourists_growth_pct,
       spend::DOUBLE AS spend_meur, 100 * (cents / nullif(base_cents, 0) - 1) AS spend_growth_pct,
       per_tourist AS spend_per_tourist_eur,
       100 * (per_tourist / nullif(base_per_tourist, 0) - 1) AS per_tourist_growth_pct,
       100 * own.nights / nullif(total.nights, 0) AS share_of_total_pct,
       100 * own.peak / nullif(own.nights, 0) AS peak_share_pct,
       100 * own.foreign_nights / nullif(own.nights, 0) AS international_share_pct
FROM {{headline_sums}} AS own
LEFT JOIN {{hotel_years}} AS total ON total.region_key = own.total_key AND total.year = 2025
WHERE own.has_nights
