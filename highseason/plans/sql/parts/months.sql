-- Every month with its attributes.
SELECT (year * 100 + month)::INT AS date_key, make_date(year, month, 1) AS date, year::INT AS year,
       month::INT AS month, quarter(date)::INT AS quarter, strftime(date, '%b') AS month_name,
       CASE WHEN month BETWEEN 6 AND 9 THEN 'Peak (Jun-Sep)'
            WHEN month IN (4, 5, 10) THEN 'Shoulder (Apr-May, Oct)'
            ELSE 'Low (Nov-Mar)' END AS season,
       date BETWEEN '2020-03-01' AND '2021-12-01' AS is_covid_period
FROM (SELECT range // 12 AS year, range % 12 + 1 AS month FROM range(12, 120000))
