SELECT region_key, territory, region, coalesce(monthly, []) AS monthly, coalesce(intl, []) AS intl
FROM (
    SELECT region_key, list(struct_pack(year, month, nights, nights_intl) ORDER BY date) AS monthly
    FROM {{dashboard_months}} GROUP BY ALL
) FULL JOIN (
    SELECT region_key,
           list(struct_pack(year, tourists, spend_meur := round_even(cents / 1000000, 0) / 100, month_rows)
                ORDER BY year) AS intl
    FROM {{international_years}} GROUP BY ALL
) USING (region_key) JOIN regions USING (region_key)
