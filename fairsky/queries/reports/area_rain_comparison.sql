-- uses: valid_forecasts
SELECT area_id, count(DISTINCT (lat, lon)) AS n_points, avg(forecast_value) AS avg_rain_mm,
       max(forecast_value) AS max_rain_mm,
       rank() OVER (ORDER BY round(avg(forecast_value) + 1e-9, 6) DESC) AS wetness_rank
FROM areas JOIN valid_forecasts ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
WHERE parameter = 'precipitation' AND in_coming_week AND NOT isnan(lat_max) AND NOT isnan(lon_max)
GROUP BY area_id
