-- uses: valid_forecasts
WITH distances AS (
    SELECT place_id, name, f.lat, f.lon,
           2 * 6371 * asin(least(1, sqrt(sin(radians(f.lat - p.lat) / 2) ^ 2
               + cos(radians(p.lat)) * cos(radians(f.lat)) * sin(radians(f.lon - p.lon) / 2) ^ 2))) AS km
    FROM places p, (SELECT DISTINCT lat, lon FROM valid_forecasts) f
    WHERE km <= 300
), neighbours AS (
    SELECT *, row_number() OVER slot AS place, if(first(km) OVER slot < 0.01, (place = 1)::INT, 1 / km ^ 2) AS weight
    FROM distances JOIN valid_forecasts USING (lat, lon)
    WINDOW slot AS (PARTITION BY place_id, forecast_timestamp, parameter ORDER BY round(km, 6), lat, lon)
    QUALIFY place <= 3
), slots AS (
    SELECT place_id, name, forecast_timestamp, parameter, weighted_avg(forecast_value, weight) AS value
    FROM neighbours GROUP BY ALL
)
SELECT place_id, forecast_timestamp::DATE AS forecast_date, parameter, name, count(*) AS n_hours,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM slots
GROUP BY ALL
