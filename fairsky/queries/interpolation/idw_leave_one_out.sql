-- uses: valid_forecasts
WITH points AS (
    SELECT DISTINCT lat, lon FROM valid_forecasts
), distances AS (
    SELECT p.lat AS own_lat, p.lon AS own_lon, f.lat, f.lon,
           2 * 6371 * asin(least(1, sqrt(sin(radians(f.lat - p.lat) / 2) ^ 2
               + cos(radians(p.lat)) * cos(radians(f.lat)) * sin(radians(f.lon - p.lon) / 2) ^ 2))) AS km
    FROM points p, points f
    WHERE km <= 300 AND (p.lat, p.lon) != (f.lat, f.lon)
), neighbours AS (
    SELECT *, row_number() OVER slot AS place, if(first(km) OVER slot < 0.01, (place = 1)::INT, 1 / km ^ 2) AS weight
    FROM distances JOIN valid_forecasts USING (lat, lon)
    WINDOW slot AS (PARTITION BY own_lat, own_lon, forecast_timestamp, parameter ORDER BY round(km, 6), lat, lon)
    QUALIFY place <= 3
), estimates AS (
    SELECT own_lat AS lat, own_lon AS lon, forecast_timestamp, parameter,
           weighted_avg(forecast_value, weight) AS estimate, min(km) AS km
    FROM neighbours GROUP BY own_lat, own_lon, forecast_timestamp, parameter
), errors AS (
    SELECT lat, lon, parameter, count(*) AS n_hours, avg(abs(estimate - forecast_value)) AS mae,
           sqrt(avg((estimate - forecast_value) ^ 2)) AS rmse, min(km) AS nearest_km
    FROM estimates JOIN valid_forecasts USING (lat, lon, forecast_timestamp, parameter) GROUP BY ALL
)
SELECT * REPLACE (if(mae < 1e-9, 0, mae) AS mae, if(rmse < 1e-9, 0, rmse) AS rmse) FROM errors
