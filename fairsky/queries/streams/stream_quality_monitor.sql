-- uses: clean_weather
SELECT lat, lon, count(*) AS row_count, max(ts) AS last_ts, count(*) - count(precipitation) AS missing_count,
       count(*) FILTER (precipitation < 0) AS negative_count, count(*) FILTER (precipitation > 500) AS extreme_count,
       negative_count = 0 AND extreme_count < 10 AS passed
FROM clean_weather
GROUP BY lat, lon
