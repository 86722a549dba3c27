-- uses: long_readings
SELECT lat, lon, parameter, date_trunc('hour', ts) AS ts, avg(value) AS value, count(*) AS n_readings
FROM long_readings
WHERE ts >= '2022-01-01' AND value IS NOT NULL
GROUP BY ALL
