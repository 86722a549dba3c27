-- uses: clean_weather
SELECT lat, lon, count(temperature) AS n_readings, avg(temperature) AS avg_temp
FROM clean_weather
WHERE ts >= '2025-09-30'
GROUP BY ALL
