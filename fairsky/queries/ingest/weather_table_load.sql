-- uses: long_readings
SELECT ts::DATE AS obs_date, count(*) // 6 AS row_count, count(DISTINCT (lat, lon)) AS num_points,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) - count(value) AS null_values
FROM long_readings
GROUP BY ALL
