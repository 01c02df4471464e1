WITH shares AS (
    SELECT region_key, year, month, 100 * nights / nullif(sum(nights) OVER (PARTITION BY region_key, year), 0) AS share
    FROM {{dashboard_months}}
)
SELECT own.region_key, own.year, own.month, own.share AS share_pct, compare_key, other.share AS compare_share_pct
FROM shares AS own JOIN {{dashboard_period_choices}} USING (region_key) JOIN regions USING (region_key)
LEFT JOIN shares AS other ON other.region_key = compare_key AND other.year = own.year AND other.month = own.month
WHERE own.year = default_year
