-- uses: clean_weather
SELECT date_trunc('hour', ts) AS hour_start, lat, lon, max(location_name) AS location_name, count(*) AS n_rows,
       avg(precipitation) AS precipitation_mm, avg(temperature) AS temperature_2m_c, avg(wind) AS windspeed_10m_ms,
       avg(humidity) AS humidity_2m_pct, avg(solar_radiation) AS solar_radiation_wm2,
       avg(cloud_cover) AS cloud_cover_pct
FROM clean_weather
GROUP BY ALL
