SELECT region_key, year, count(*) AS rows_used, 1e6 * sum(spend_meur) / sum(tourists) AS recomputed_eur,
       sum(spend_per_tourist_eur * tourists) / sum(tourists) AS published_weighted_eur,
       avg(spend_per_tourist_eur) AS published_plain_eur,
       max(spend_per_tourist_eur / (1e6 * spend_meur / tourists)) AS max_ratio,
       min(spend_per_tourist_eur / (1e6 * spend_meur / tourists)) AS min_ratio
FROM {{international_rows}} WHERE tourists > 0 AND spend_meur > 0 AND spend_per_tourist_eur IS NOT NULL GROUP BY ALL
