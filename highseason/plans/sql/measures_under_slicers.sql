SELECT * EXCLUDE (territory, region, year, season) REPLACE (spend_meur::DOUBLE AS spend_meur)
FROM {{evaluate_measures}}
WHERE year = 2025 AND season LIKE 'Shoulder%'
