-- uses: weather_in_utc
SELECT lat, lon, origin + to_hours(step) AS forecast_timestamp,
       step::INT AS hour_offset, epoch(forecast_timestamp)::BIGINT AS ts_unix,
       hour(forecast_timestamp)::INT AS hour_of_day, (dayofweek(forecast_timestamp) + 1)::INT AS day_of_week,
       dayofyear(forecast_timestamp)::INT AS day_of_year, month(forecast_timestamp)::INT AS month
FROM (SELECT DISTINCT lat, lon, date_trunc('hour', max(ts) OVER ()) AS origin FROM weather_in_utc),
     generate_series(1, 336) steps (step)
