-- uses: valid_requests, valid_forecasts
SELECT request_id, start_ts, end_ts, lat, lon,
       2 * 6371 * asin(least(1, sqrt(sin(radians(lat - latitude) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ^ 2))) AS km
FROM valid_requests, (SELECT DISTINCT lat, lon FROM valid_forecasts)
