-- uses: valid_forecasts
SELECT lat, lon, parameter, hour(forecast_timestamp)::INT AS hour_of_day, count(*) AS n_values,
       avg(forecast_value) AS avg_value, min(forecast_value) AS min_value, max(forecast_value) AS max_value
FROM valid_forecasts
WHERE in_coming_week
GROUP BY ALL
