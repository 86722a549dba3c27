-- uses: series_residuals
WITH future AS (
    SELECT lat, lon, parameter, avg(value) AS mean, stddev_samp(residual) AS deviation,
           max(ts) + to_hours(unnest(generate_series(1, 336))) AS forecast_timestamp
    FROM series_residuals GROUP BY lat, lon, parameter
), usual AS (
    SELECT lat, lon, parameter, hour(ts) AS hour_of_day, avg(value) AS hour_mean FROM series_residuals GROUP BY ALL
)
SELECT lat, lon, parameter, forecast_timestamp, coalesce(hour_mean, mean) AS forecast_value,
       if(deviation < 1e-9, 0, deviation) AS standard_error,
       forecast_value - 1.6448536269514722 * standard_error AS prediction_interval_lower,
       forecast_value + 1.6448536269514722 * standard_error AS prediction_interval_upper
FROM (SELECT *, hour(forecast_timestamp) AS hour_of_day FROM future)
LEFT JOIN usual USING (lat, lon, parameter, hour_of_day)
