-- uses: judged_request_hours
WITH peak AS (
    SELECT request_id, forecast_timestamp AS peak_hour, severity AS peak_severity
    FROM judged_request_hours WHERE asked
    QUALIFY row_number() OVER (PARTITION BY request_id
        ORDER BY severity DESC, len(concerns) DESC, forecast_timestamp) = 1
), best AS (
    SELECT request_id, forecast_timestamp AS best_hour, severity AS best_severity
    FROM judged_request_hours JOIN valid_requests USING (request_id)
    WHERE complete AND forecast_timestamp::DATE <= end_ts::DATE + 1
    QUALIFY row_number() OVER (PARTITION BY request_id
        ORDER BY severity, len(concerns), abs(epoch_us(forecast_timestamp) - epoch_us(start_ts)),
                 forecast_timestamp) = 1
)
SELECT * FROM peak LEFT JOIN best USING (request_id)
