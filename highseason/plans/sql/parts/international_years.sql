-- International sums per region and year. Cents keep ratios of spend exact.
SELECT region_key, year, count(*) AS month_rows, sum(tourists)::BIGINT AS tourists, sum(spend_meur) AS spend,
       (sum(spend_meur) * 100000000)::HUGEINT AS cents,
       1e6 * sum(spend_meur) / nullif(sum(tourists), 0) AS per_tourist
FROM {{international_rows}} GROUP BY ALL
