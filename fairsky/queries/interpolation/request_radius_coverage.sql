-- uses: request_distances
WITH in_reach AS (
    SELECT request_id, lat, lon, km FROM request_distances JOIN valid_forecasts USING (lat, lon)
    WHERE km <= 300 AND forecast_timestamp BETWEEN start_ts AND end_ts
)
SELECT request_id, count(km) AS n_records, count(DISTINCT (lat, lon)) FILTER (km IS NOT NULL) AS n_points,
       min(km) AS nearest_km, max(km) AS furthest_km
FROM valid_requests LEFT JOIN in_reach USING (request_id)
GROUP BY ALL
