-- uses: clean_weather
SELECT lat, lon, parameter, ts, value
FROM clean_weather
UNPIVOT INCLUDE NULLS
    (value FOR parameter IN (precipitation, temperature, wind, humidity, solar_radiation, cloud_cover))
