-- uses: valid_forecasts
SELECT location_id, forecast_timestamp, parameter, name, round(forecast_value + 1e-9, 2) AS forecast,
       round(finite_lower + 1e-9, 2) AS lower_bound, round(finite_upper + 1e-9, 2) AS upper_bound
FROM locations JOIN valid_forecasts USING (lat, lon)
WHERE forecast_timestamp BETWEEN '2025-10-05 08:00' AND '2025-10-05 09:00'
