-- uses: request_reach
WITH series AS (
    SELECT request_id, parameter, count(*) FILTER (parameter = 'precipitation' AND forecast_value != 0) AS rain_hours,
           list({ts: forecast_timestamp, value: forecast_value, lower: prediction_interval_lower,
                 upper: prediction_interval_upper, standard_error: standard_error}
                ORDER BY forecast_timestamp) AS points,
           {parameter: parameter, n_values: count(*), min_value: round(min(forecast_value) + 1e-9, 2),
            max_value: round(max(forecast_value) + 1e-9, 2), avg_value: round(avg(forecast_value) + 1e-9, 2)} AS stats
    FROM request_hourly_forecast GROUP BY request_id, parameter
), answers AS (
    SELECT request_id, list({parameter: parameter, points: points} ORDER BY parameter) AS forecasts,
           list(stats ORDER BY parameter) AS summary_stats, max(rain_hours) AS rain_hours
    FROM series GROUP BY ALL
)
SELECT request_id, CASE WHEN NOT valid THEN 'invalid' WHEN near IS NULL THEN 'no_data' ELSE 'ok' END AS status,
       coalesce(total_records, 0) AS total_records, duration_hours, interpolation_used,
       round(near, 2) AS nearest_distance_km, confidence, forecasts, summary_stats, rain_hours
FROM request_validation LEFT JOIN request_reach USING (request_id) LEFT JOIN answers USING (request_id)
