-- uses: valid_forecasts
WITH local AS (
    SELECT *, (hour(forecast_timestamp) + floor(lon / 15 + 0.5) + 24) % 24 AS local_hour FROM valid_forecasts
)
SELECT lat, lon, parameter, count(*) FILTER (local_hour < 12) AS n_morning,
       count(*) FILTER (local_hour > 12) AS n_evening, avg(forecast_value) FILTER (local_hour < 12) AS morning_avg,
       avg(forecast_value) FILTER (local_hour > 12) AS evening_avg
FROM local
WHERE local_hour BETWEEN 6 AND 11 OR local_hour BETWEEN 17 AND 22
GROUP BY ALL
