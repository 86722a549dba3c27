-- uses: forecasts_in_utc
SELECT parameter, forecast_timestamp::DATE AS forecast_date, strftime(forecast_timestamp, '%A, %B %d') AS date_display,
       count(valid_value) AS n_valid, avg(valid_value) AS avg_value, max(valid_value) AS max_value
FROM forecasts_in_utc
GROUP BY ALL
