-- uses: forecasts_in_utc
WITH series AS (
    SELECT lat, lon,
           unnest(['precipitation', 'temperature', 'wind', 'humidity', 'solar_radiation', 'cloud_cover']) AS parameter
    FROM locations
    UNION
    SELECT lat, lon, parameter FROM issued_forecasts
)
SELECT lat, lon, parameter, count(forecast_timestamp) AS forecast_count,
       count(forecast_timestamp) - count(forecast_value) AS null_count,
       count(*) FILTER (forecast_value <= -900) AS fill_count,
       count(*) FILTER (prediction_interval_lower > prediction_interval_upper) AS inverted_count,
       count(*) FILTER (parameter = 'precipitation' AND prediction_interval_lower < 0) AS negative_lower_count,
       forecast_count = 336 AND null_count = 0 AND inverted_count = 0 AS passed
FROM series LEFT JOIN forecasts_in_utc USING (lat, lon, parameter)
GROUP BY lat, lon, parameter
