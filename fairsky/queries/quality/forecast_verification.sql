-- uses: forecasts_in_utc, training_series_hourly
WITH issued AS (
    SELECT *, forecast_timestamp AS ts, min(forecast_timestamp) OVER (PARTITION BY lat, lon, parameter) AS first_ts
    FROM forecasts_in_utc
)
SELECT parameter, (1 + date_sub('hour', first_ts, ts) // 24)::INT AS lead_day, count(*) AS n_pairs,
       avg(valid_value - value) AS bias, avg(abs(valid_value - value)) AS mae,
       sqrt(avg((valid_value - value) ^ 2)) AS rmse,
       avg((round(value, 6) BETWEEN finite_lower AND finite_upper)::INT)
           FILTER (finite_lower IS NOT NULL AND finite_upper IS NOT NULL) AS coverage
FROM issued JOIN training_series_hourly USING (lat, lon, parameter, ts)
WHERE valid_value IS NOT NULL
GROUP BY ALL
