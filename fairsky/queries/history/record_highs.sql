-- uses: long_readings
SELECT lat, lon, parameter, value AS record_value, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT ts) AS times_reached
FROM (SELECT * FROM long_readings QUALIFY value = max(value) OVER (PARTITION BY lat, lon, parameter))
GROUP BY ALL
