-- uses: valid_forecasts
SELECT lat, lon, forecast_timestamp, forecast_value AS rain_mm_per_hour, prediction_interval_lower,
       prediction_interval_upper,
       CASE WHEN forecast_value > 2.5 THEN 'HIGH_RAIN_RISK' WHEN forecast_value > 0.5 THEN 'LIGHT_RAIN_POSSIBLE'
            ELSE 'NO_RAIN_EXPECTED' END AS rain_risk
FROM valid_forecasts
WHERE parameter = 'precipitation' AND forecast_timestamp::DATE = '2025-10-11' AND hour(forecast_timestamp) IN (8, 9)
