-- uses: valid_forecasts
SELECT lat, lon, forecast_timestamp, r.forecast_value AS rain_mm, t.forecast_value AS temp_c,
       w.forecast_value AS wind_ms,
       CASE WHEN rain_mm > 1 THEN 'UNSAFE_RAIN' WHEN wind_ms > 12 THEN 'UNSAFE_WIND'
            WHEN temp_c > 35 OR temp_c < 15 THEN 'UNCOMFORTABLE_TEMP' ELSE 'SAFE_FOR_CYCLING' END AS recommendation
FROM valid_forecasts r
JOIN valid_forecasts t USING (lat, lon, forecast_timestamp)
JOIN valid_forecasts w USING (lat, lon, forecast_timestamp)
WHERE r.parameter = 'precipitation' AND t.parameter = 'temperature' AND w.parameter = 'wind'
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY forecast_timestamp) <= 24
