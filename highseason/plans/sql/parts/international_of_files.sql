-- The international fact of the latest downloads.
WITH latest AS MATERIALIZED (SELECT * FROM {{file_rows}} WHERE is_latest),
     arrivals_export AS (SELECT * EXCLUDE (survey) FROM latest WHERE survey = 'arrivals'),
     spending_export AS (SELECT * EXCLUDE (survey) FROM latest WHERE survey = 'spending')
SELECT * FROM {{build_international_fact}}
