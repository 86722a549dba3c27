WITH requests AS (
    SELECT DISTINCT * FROM activity_requests
), parts AS (
    SELECT request_id, side, regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']) AS part
    FROM requests UNPIVOT (text FOR side IN (start_time, end_time))
), instants AS (
    SELECT request_id, side, coalesce(try_cast(part.hours AS INT) * 60 + try_cast(part.minutes AS INT), 0) AS zone,
           if(zone <= 18 * 60, try_cast(trim(part.day || ' ' || part.clock) AS TIMESTAMP), NULL)
               - to_minutes(if(part.sign = '-', -zone, zone)) AS instant
    FROM parts
), judged AS (
    SELECT r.request_id, s.instant AS start_ts, e.instant AS end_ts,
           CASE WHEN location_name || start_time || end_time || activity_type IS NULL OR latitude + longitude IS NULL
                    THEN 'missing_field'
                -- Range tests can be answered from file statistics, which leave NaN out.
                WHEN isnan(latitude + longitude) THEN 'bad_coordinates'
                WHEN NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) THEN 'bad_coordinates'
                WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_time'
                WHEN end_ts <= start_ts THEN 'end_not_after_start' END AS reason
    FROM requests r
    LEFT JOIN instants s ON s.request_id = r.request_id AND s.side = 'start_time'
    LEFT JOIN instants e ON e.request_id = r.request_id AND e.side = 'end_time'
)
SELECT request_id, reason IS NULL AS valid, reason, start_ts, end_ts,
       if(reason IS NULL, date_sub('hour', start_ts, end_ts), NULL) AS duration_hours
FROM judged
