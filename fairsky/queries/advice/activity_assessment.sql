-- uses: request_verdicts, alternative_time_slots
WITH offers AS (
    SELECT request_id, list(slot_start ORDER BY slot_rank) AS starts FROM alternative_time_slots GROUP BY ALL
), coverage AS (
    SELECT request_id, (floor(epoch(end_ts) / 3600) - ceil(epoch(start_ts) / 3600) + 1)::BIGINT AS n_asked,
           nullif(n_asked - count(*), 0) AS uncovered, nullif(count(*) FILTER (NOT complete), 0) AS partial_hours
    FROM judged_request_hours JOIN valid_requests USING (request_id) WHERE asked GROUP BY request_id, n_asked
), gaps AS (
    SELECT request_id, 'Not judged for lack of a forecast: ' || nullif(concat_ws('; also ',
               uncovered || ' of the ' || n_asked || ' hours',
               concat_ws(' or ',
                   if(count_if(parameter = 'temperature') < count(DISTINCT forecast_timestamp), 'temperature', NULL),
                   if(count_if(parameter = 'precipitation') < count(DISTINCT forecast_timestamp), 'precipitation', NULL),
                   if(count_if(parameter = 'wind') < count(DISTINCT forecast_timestamp), 'wind', NULL))
                   || ' in ' || partial_hours || ' of the ' || n_asked || ' hours'), '') || '.' AS unjudged
    FROM coverage JOIN request_hourly_forecast USING (request_id) GROUP BY request_id, n_asked, uncovered, partial_hours
)
SELECT request_verdicts.* EXCLUDE (received_at), if(status = 'ok', coalesce(starts, []), NULL) AS alternative_starts,
       CASE risk_level
           WHEN 'low' THEN if(unjudged IS NULL, 'Go ahead: the forecast stays within the safe limits for this activity.',
                              'The forecast shows no risk, but it is incomplete.')
           WHEN 'medium' THEN 'Go ahead with care, and keep an eye on '
               || replace(array_to_string(primary_concerns, ', '), '_', ' ') || '.'
           WHEN 'high' THEN 'Do not go as planned, because of '
               || replace(array_to_string(primary_concerns, ', '), '_', ' ')
               || coalesce(strftime(starts[1], '; the nearest clear slot starts on %Y-%m-%d at %H:00 UTC.'),
                           '; neither that day nor the next has a clear slot of the same length.')
       END || coalesce(' ' || unjudged, '') AS recommendation
FROM request_verdicts LEFT JOIN offers USING (request_id) LEFT JOIN gaps USING (request_id)
