-- uses: training_series_hourly
SELECT lat, lon, parameter, ts, value, value - avg(value) OVER (PARTITION BY lat, lon, parameter, hour(ts)) AS residual,
       count(*) OVER (PARTITION BY lat, lon, parameter) AS n_hours
FROM training_series_hourly
QUALIFY n_hours >= 48
