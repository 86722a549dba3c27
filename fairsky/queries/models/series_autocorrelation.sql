-- uses: training_series_hourly
WITH later AS (
    SELECT lat, lon, parameter, lag_hours, ts - to_hours(lag_hours) AS ts, value AS later_value
    FROM training_series_hourly, (VALUES (1), (2), (3), (24), (168)) lags (lag_hours)
)
SELECT lat, lon, parameter, lag_hours, count(value) AS n_pairs,
       CASE WHEN count(value) >= 3 AND var_pop(value) >= 1e-9
                 AND var_pop(later_value) FILTER (value IS NOT NULL) >= 1e-9
            THEN corr(value, later_value) END AS correlation
FROM later LEFT JOIN training_series_hourly USING (lat, lon, parameter, ts)
GROUP BY ALL
