-- uses: forecasts_in_utc, training_series_hourly
WITH starts AS (
    SELECT lat, lon, parameter, min(forecast_timestamp) AS start_ts FROM forecasts_in_utc GROUP BY ALL
), ranges AS (
    SELECT lat, lon, parameter, count(*) AS n_hours, min(value) AS history_min, max(value) AS history_max,
           max(value) - min(value) AS width
    FROM starts JOIN training_series_hourly USING (lat, lon, parameter) WHERE ts < start_ts GROUP BY ALL
)
SELECT lat, lon, parameter, count(*) AS n_forecasts, coalesce(n_hours, 0) AS n_history, history_min, history_max,
       if(n_history < 48, NULL, count(*) FILTER (
           valid_value NOT BETWEEN history_min - width - 1e-6 AND history_max + width + 1e-6)) AS n_outliers,
       if(n_history < 48, NULL, count(*) > 1 AND count(DISTINCT valid_value) = 1 AND width > 1e-6) AS is_flat,
       CASE WHEN n_history < 48 THEN 'short_history' WHEN n_outliers > 0 THEN 'unrealistic'
            WHEN is_flat THEN 'flat' ELSE 'plausible' END AS verdict
FROM forecasts_in_utc LEFT JOIN ranges USING (lat, lon, parameter)
WHERE valid_value IS NOT NULL
GROUP BY lat, lon, parameter, n_hours, history_min, history_max, width
