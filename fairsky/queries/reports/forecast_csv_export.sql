-- uses: forecasts_in_utc
SELECT forecast_timestamp, lat, lon, parameter, forecast_value, prediction_interval_lower, prediction_interval_upper,
       CASE parameter WHEN 'precipitation' THEN 'mm/hour' WHEN 'temperature' THEN '°C' WHEN 'wind' THEN 'm/s'
                      WHEN 'humidity' THEN '%' WHEN 'solar_radiation' THEN 'W/m²' WHEN 'cloud_cover' THEN '%'
       END AS unit
FROM forecasts_in_utc
QUALIFY valid_value IS NOT NULL
    AND forecast_timestamp < min(forecast_timestamp) OVER (PARTITION BY lat, lon, parameter) + INTERVAL 168 HOUR
