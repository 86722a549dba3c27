-- uses: hourly_weather
SELECT lat, lon, * EXCLUDE (lat, lon, location_name) FROM hourly_weather
