-- uses: request_distances
WITH neighbours AS (
    SELECT request_id, forecast_timestamp, parameter, forecast_value, km, row_number() OVER slot AS place,
           if(first(km) OVER slot < 0.01, (place = 1)::INT, 1 / km ^ 2) AS weight
    FROM request_distances JOIN valid_forecasts USING (lat, lon)
    WHERE forecast_timestamp BETWEEN start_ts AND end_ts
    WINDOW slot AS (PARTITION BY request_id, forecast_timestamp, parameter ORDER BY round(km, 6), lat, lon)
    QUALIFY place <= 3
), slots AS (
    SELECT request_id, parameter, weighted_avg(forecast_value, weight) AS value, min(km) AS near, max(km) AS far
    FROM neighbours GROUP BY request_id, forecast_timestamp, parameter
), totals AS (
    SELECT request_id, count(*) AS total_records, avg(value) FILTER (parameter = 'temperature') AS avg_temperature,
           max(value) FILTER (parameter = 'precipitation') AS max_precipitation, min(near) AS nearest_km,
           max(far) AS furthest_km
    FROM slots GROUP BY ALL
)
SELECT *, CASE WHEN nearest_km > 500 THEN ['extreme_distance'] WHEN nearest_km > 300 THEN ['large_distance'] ELSE [] END
          || if(furthest_km > 200 AND furthest_km - nearest_km > 100, ['spread'], []) AS warnings
FROM totals
