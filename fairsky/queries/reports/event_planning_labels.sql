-- uses: valid_forecasts
SELECT lat, lon, parameter, forecast_timestamp, round(forecast_value + 1e-9, 2) AS value,
       round(finite_lower + 1e-9, 2) AS lower_bound, round(finite_upper + 1e-9, 2) AS upper_bound,
       CASE parameter
           WHEN 'precipitation' THEN if(forecast_value < 1, 'Light', if(forecast_value < 5, 'Moderate', 'Heavy'))
           WHEN 'temperature' THEN if(forecast_value < 25, 'Cool', if(forecast_value < 30, 'Warm', 'Hot'))
           WHEN 'humidity' THEN if(forecast_value < 70, 'Comfortable', if(forecast_value < 85, 'Humid', 'Very Humid'))
           ELSE 'OK' END AS assessment
FROM valid_forecasts
WHERE forecast_timestamp >= '2025-10-07' AND dayname(forecast_timestamp) = 'Saturday' AND hour(forecast_timestamp) = 8
