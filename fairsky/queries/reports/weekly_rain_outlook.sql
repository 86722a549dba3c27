-- uses: valid_forecasts
SELECT forecast_timestamp::DATE AS forecast_date, lat, lon, count(*) AS n_hours,
       avg(forecast_value) AS avg_daily_precip_mm, max(forecast_value) AS max_hourly_precip_mm
FROM valid_forecasts
WHERE parameter = 'precipitation' AND in_coming_week
GROUP BY ALL
