-- uses: forecasts_in_utc
SELECT parameter, count(*) AS num_forecasts, count(DISTINCT lat) AS num_lats,
       count(DISTINCT (lat, lon)) AS num_locations, count(*) // 336 AS grid_points,
       min(forecast_timestamp) AS start_time, max(forecast_timestamp) AS end_time, count(valid_value) AS num_valid,
       avg(valid_value) AS avg_value, min(valid_value) AS min_value, max(valid_value) AS max_value,
       stddev_samp(valid_value) AS stddev_value
FROM forecasts_in_utc
GROUP BY ALL
