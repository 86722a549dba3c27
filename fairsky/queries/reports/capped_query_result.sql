-- uses: valid_forecasts
SELECT (row_number() OVER (ORDER BY forecast_timestamp, lat, lon))::INT AS row_no,
       strftime(forecast_timestamp, '%Y-%m-%dT%H:%M:%S+00:00') AS forecast_time, lat, lon, forecast_value,
       prediction_interval_lower, prediction_interval_upper, count(*) OVER () AS total_rows
FROM valid_forecasts
WHERE parameter = 'precipitation' AND in_coming_week
QUALIFY row_no <= 100
