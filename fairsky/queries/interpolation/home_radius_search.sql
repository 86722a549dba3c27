-- uses: valid_forecasts
SELECT 2 * 6371 * asin(least(1, sqrt(sin(radians(lat - 7.07) / 2) ^ 2
           + cos(radians(7.07)) * cos(radians(lat)) * sin(radians(lon - 125.61) / 2) ^ 2))) AS distance_km,
       forecast_timestamp, parameter, lat, lon, forecast_value
FROM valid_forecasts
WHERE distance_km <= 300 AND forecast_timestamp BETWEEN '2025-10-07' AND '2025-10-14'
