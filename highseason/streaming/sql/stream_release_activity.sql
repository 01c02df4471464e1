SELECT territory, make_timestamp(epoch_us(published_at))::DATE AS published_on, count(*) AS releases,
       count(*) FILTER (delay > 86400) AS late_releases, trunc(max(delay))::BIGINT AS max_delay_seconds,
       max(date_key) AS latest_date_key
FROM (SELECT DISTINCT *, (epoch_us(received_at) - epoch_us(published_at)) / 1000000 AS delay FROM hotel_releases)
JOIN regions USING (region_key) GROUP BY ALL
