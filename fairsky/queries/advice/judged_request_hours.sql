-- uses: judged_request_values
SELECT request_id, forecast_timestamp, count(*)::INT AS n_parameters, max(severity) AS severity,
       coalesce(list(parameter ORDER BY parameter) FILTER (severity > 0), []) AS concerns, asked,
       count(*) FILTER (parameter IN ('temperature', 'precipitation', 'wind')) = 3 AS complete
FROM judged_request_values
GROUP BY ALL
