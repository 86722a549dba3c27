-- uses: forecasts_in_utc
WITH numbered AS (
    SELECT *, date_sub('hour', min(forecast_timestamp) OVER (PARTITION BY parameter), forecast_timestamp) // 24 AS day
    FROM forecasts_in_utc
)
SELECT parameter, day::INT AS day_num, count(valid_value) AS n_valid, avg(valid_value) AS avg_value,
       max(valid_value) AS max_value
FROM numbered
GROUP BY parameter, day
QUALIFY row_number() OVER (PARTITION BY parameter ORDER BY day) <= 14
