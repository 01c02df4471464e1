SELECT region_key, year, season, sum(tourists)::BIGINT AS tourists, sum(spend_meur)::DECIMAL(30, 8) AS spend_meur,
       1e6 * sum(spend_meur) / nullif(sum(tourists), 0) AS spend_per_tourist_eur
FROM {{international_rows}} GROUP BY ALL
