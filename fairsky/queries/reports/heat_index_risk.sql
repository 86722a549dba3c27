-- uses: valid_forecasts
SELECT lat, lon, forecast_timestamp, t.forecast_value AS temperature_c, h.forecast_value AS humidity_pct,
       temperature_c + 0.5 * (humidity_pct / 100) * (temperature_c - 14) AS heat_index,
       CASE WHEN round(heat_index, 6) > 41 THEN 'EXTREME_DANGER' WHEN round(heat_index, 6) > 39 THEN 'DANGER'
            WHEN round(heat_index, 6) > 32 THEN 'EXTREME_CAUTION' WHEN round(heat_index, 6) > 27 THEN 'CAUTION'
            ELSE 'SAFE' END AS heat_risk_level
FROM valid_forecasts t JOIN valid_forecasts h USING (lat, lon, forecast_timestamp)
WHERE t.parameter = 'temperature' AND h.parameter = 'humidity' AND hour(forecast_timestamp) BETWEEN 14 AND 17
