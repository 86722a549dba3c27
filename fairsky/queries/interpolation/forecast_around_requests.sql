-- uses: request_distances
-- Covers each request's own hours, marked `asked`, and the days around them in which better hours are sought.
WITH neighbours AS (
    SELECT *, row_number() OVER slot AS place, first(km) OVER slot < 0.01 AS exact
    FROM request_distances JOIN valid_forecasts USING (lat, lon)
    WHERE km <= 300 AND forecast_timestamp >= start_ts::DATE AND forecast_timestamp <= end_ts + INTERVAL 2 DAY
    WINDOW slot AS (PARTITION BY request_id, forecast_timestamp, parameter ORDER BY round(km, 6), lat, lon)
    QUALIFY place <= if(exact, 1, 3)
)
SELECT request_id, forecast_timestamp, parameter, weighted_avg(forecast_value, weight) AS forecast_value,
       sum(finite_lower * weight) / sum(weight) FILTER (finite_lower IS NOT NULL) AS prediction_interval_lower,
       sum(finite_upper * weight) / sum(weight) FILTER (finite_upper IS NOT NULL) AS prediction_interval_upper,
       sum(standard_error * weight) / sum(weight) FILTER (standard_error IS NOT NULL) AS standard_error,
       CASE WHEN bool_or(exact) THEN 'exact_match' WHEN count(*) = 1 THEN 'nearest_point' ELSE 'idw' END AS method,
       count(*)::INT AS n_points, min(km) AS nearest_km, forecast_timestamp BETWEEN start_ts AND end_ts AS asked
FROM (SELECT *, if(exact, 1, 1 / km ^ 2) AS weight FROM neighbours)
GROUP BY ALL
