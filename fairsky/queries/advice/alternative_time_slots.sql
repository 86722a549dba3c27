-- uses: judged_request_hours
WITH unsafe AS (
    SELECT request_id, start_ts,
           date_diff('hour', start_ts, end_ts) + (start_ts = date_trunc('hour', start_ts))::INT AS n_hours
    FROM valid_requests
    WHERE request_id IN (SELECT request_id FROM judged_request_hours WHERE asked AND severity = 2)
), clear AS (
    SELECT *,
           forecast_timestamp - to_hours(row_number() OVER (PARTITION BY request_id ORDER BY forecast_timestamp)) AS run
    FROM judged_request_hours JOIN unsafe USING (request_id)
    WHERE complete AND severity = 0
), slots AS (
    SELECT request_id, run, forecast_timestamp AS slot_start, forecast_timestamp + to_hours(n_hours - 1) AS slot_end,
           abs(epoch_us(forecast_timestamp) - epoch_us(start_ts)) AS away
    FROM clear
    QUALIFY slot_end <= max(forecast_timestamp) OVER (PARTITION BY request_id, run)
        AND slot_start::DATE <= start_ts::DATE + 1
), kept AS (
    SELECT * FROM slots QUALIFY row_number() OVER (PARTITION BY request_id, run ORDER BY away, slot_start) = 1
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY away, slot_start))::INT AS slot_rank,
       slot_start, slot_end
FROM kept
QUALIFY slot_rank <= 3
