WITH facts AS (
    SELECT 'fact_hotel' AS fact_name, unnest(['date_key', 'region_key', 'market_key']) AS key_name,
           unnest([date_key, region_key, market_key]) AS member, overnight_stays AS amount FROM stored_hotel
    UNION ALL SELECT 'fact_international', unnest(['date_key', 'region_key']), unnest([date_key, region_key]), tourists
    FROM stored_international
), dimensions AS (
    SELECT DISTINCT key_name, member FROM facts WHERE key_name = 'date_key'
    UNION ALL SELECT 'region_key', region_key FROM regions
    UNION ALL SELECT 'market_key', unnest([1, 2, 3])
), relationships AS (
    SELECT 'fact_hotel' AS fact_name, unnest(['date_key', 'region_key', 'market_key']) AS key_name
    UNION ALL SELECT 'fact_international', unnest(['date_key', 'region_key'])
), fact_side AS (
    SELECT fact_name, key_name, count(facts.member) AS fact_rows,
           count(facts.member) - count(dimensions.member) AS unmatched_rows,
           (sum(amount) FILTER (dimensions.member IS NOT NULL))::BIGINT AS matched_total
    FROM relationships LEFT JOIN facts USING (fact_name, key_name) LEFT JOIN dimensions USING (key_name, member)
    GROUP BY ALL
), dimension_side AS (
    SELECT fact_name, key_name, count(dimensions.member) AS members,
           count(dimensions.member) - count(used.member) AS unused_members
    FROM relationships LEFT JOIN dimensions USING (key_name)
    LEFT JOIN (SELECT DISTINCT fact_name, key_name, member FROM facts) AS used USING (fact_name, key_name, member)
    GROUP BY ALL
)
SELECT fact_name, key_name, fact_rows, unmatched_rows, members, unused_members, matched_total
FROM fact_side JOIN dimension_side USING (fact_name, key_name)
