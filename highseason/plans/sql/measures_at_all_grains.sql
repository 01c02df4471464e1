WITH labelled AS (
    SELECT *, unnest(['month', 'quarter', 'season', 'year', 'all']) AS grain,
           unnest([strftime(date, '%Y-%m'), strftime(date, '%Y-Q') || quarter,
                   strftime(date, '%Y-') || split_part(season, ' ', 1), strftime(date, '%Y'), 'all']) AS period_label
    FROM (FROM {{hotel_rows}} UNION ALL BY NAME FROM {{international_rows}})
)
SELECT region_key, grain, period_label, (sum(overnight_stays) FILTER (market_key = 1))::BIGINT AS hotel_nights,
       (sum(travellers) FILTER (market_key = 1))::BIGINT AS hotel_guests, sum(tourists)::BIGINT AS tourists,
       sum(spend_meur)::DECIMAL(30, 8) AS spend_meur, hotel_nights / nullif(hotel_guests, 0) AS avg_nights_per_guest,
       sum(overnight_stays) FILTER (market_key = 3) / nullif(hotel_nights, 0) AS international_share,
       1e6 * sum(spend_meur) / nullif(sum(tourists), 0) AS spend_per_tourist_eur
FROM labelled GROUP BY region_key, grain, period_label
