-- uses: judged_request_values
SELECT request_id, parameter, count(*) AS n_hours, round(min(forecast_value) + 1e-9, 2) AS min_value,
       round(max(forecast_value) + 1e-9, 2) AS max_value, round(avg(forecast_value) + 1e-9, 2) AS avg_value,
       coalesce(list(forecast_timestamp ORDER BY forecast_timestamp) FILTER (severity > 0), []) AS extreme_hours,
       max(severity) AS worst_severity
FROM judged_request_values
WHERE asked
GROUP BY ALL
