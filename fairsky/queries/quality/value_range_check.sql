-- uses: long_readings
SELECT lat, lon, parameter, count(value) AS n_valid, count(*) - count(value) AS n_missing,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
       count(*) FILTER (parameter != 'temperature' AND value < 0) AS below_count,
       count(*) FILTER (parameter = 'precipitation' AND value > 500
                        OR parameter IN ('humidity', 'cloud_cover') AND value > 100) AS above_count,
       below_count = 0 AND above_count < 10 AS passed
FROM long_readings
GROUP BY lat, lon, parameter
