-- uses: forecast_around_requests, activity_classification, safety_rules
WITH forecast AS (
    SELECT *, bool_or(parameter = 'temperature' AND round(forecast_value, 6) > 32)
                  OVER (PARTITION BY request_id, forecast_timestamp) AS hot
    FROM forecast_around_requests JOIN activity_classification USING (request_id)
)
SELECT request_id, forecast_timestamp, f.parameter, f.activity_class, forecast_value, coalesce(severity, 0) AS severity,
       threshold, direction, asked
FROM forecast f
LEFT JOIN safety_rules r ON r.activity_class = f.activity_class AND r.parameter = f.parameter
    AND round(forecast_value, 6) BETWEEN low AND high AND (hot OR NOT only_when_hot)
QUALIFY row_number() OVER (PARTITION BY request_id, forecast_timestamp, f.parameter ORDER BY r.severity DESC) = 1
