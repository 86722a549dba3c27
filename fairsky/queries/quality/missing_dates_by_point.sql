-- uses: weather_in_utc
SELECT lat, lon, unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS missing_date
FROM weather_in_utc GROUP BY lat, lon
EXCEPT
SELECT lat, lon, ts::DATE FROM weather_in_utc
