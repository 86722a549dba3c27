-- uses: weather_in_utc, forecasts_in_utc
SELECT 'Raw Data' AS stage, count(*) AS row_count, count(DISTINCT location_name) AS num_locations,
       count(DISTINCT (lat, lon)) AS num_points, NULL::BIGINT AS num_parameters, min(ts) AS first_ts, max(ts) AS last_ts
FROM weather_in_utc
UNION ALL
SELECT 'Forecast', count(*), count(DISTINCT lat), count(DISTINCT (lat, lon)), count(DISTINCT parameter),
       min(forecast_timestamp), max(forecast_timestamp)
FROM forecasts_in_utc
