-- The hotel fact of the latest downloads.
WITH latest AS MATERIALIZED (SELECT * FROM {{file_rows}} WHERE is_latest),
     hotel_export AS (SELECT * EXCLUDE (survey) FROM latest WHERE survey = 'hotels')
SELECT * FROM {{build_hotel_fact}}
