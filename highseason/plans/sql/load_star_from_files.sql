WITH hotel AS MATERIALIZED {{hotel_of_files}}, international AS MATERIALIZED {{international_of_files}}
SELECT 'fact_hotel' AS table_name, count(*) AS row_count, sum(overnight_stays)::BIGINT AS control_total
FROM hotel JOIN regions USING (region_key)
UNION ALL SELECT 'fact_international', count(*), sum(tourists)::BIGINT
FROM international JOIN regions USING (region_key)
UNION ALL SELECT 'dim_date', count(*), NULL FROM (SELECT date_key FROM hotel UNION SELECT date_key FROM international)
UNION ALL SELECT 'dim_region', count(*), NULL FROM regions
UNION ALL SELECT 'dim_market', 3, NULL
