-- uses: long_readings
WITH present AS (
    SELECT DISTINCT lat, lon, parameter, date_trunc('hour', ts) AS ts FROM long_readings WHERE value IS NOT NULL
), steps AS (
    SELECT *, lead(ts) OVER (PARTITION BY lat, lon, parameter ORDER BY ts) AS next_ts FROM present
)
SELECT lat, lon, parameter, ts + INTERVAL 1 HOUR AS gap_start, next_ts - INTERVAL 1 HOUR AS gap_end,
       date_sub('hour', ts, next_ts) - 1 AS missing_hours
FROM steps
WHERE missing_hours > 0
