-- uses: clean_grid, valid_requests
WITH nearest AS (
    SELECT request_id, lat, lon,
           2 * 6371 * asin(least(1, sqrt(sin(radians(lat - latitude) / 2) ^ 2
               + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ^ 2))) AS distance_km
    FROM valid_requests, (SELECT DISTINCT lat, lon FROM grid_daily)
    WHERE distance_km <= 300
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY round(distance_km, 6), lat, lon) = 1
), asked AS (
    SELECT DISTINCT request_id,
           strftime(unnest(generate_series(start_ts::DATE, end_ts::DATE, INTERVAL 1 DAY)), '%m-%d') AS calendar_day
    FROM valid_requests
)
SELECT request_id, lat AS cell_lat, lon AS cell_lon, distance_km, count(obs_date) AS n_days,
       avg((t2m > 26.67)::INT) AS p_hot, avg((prectotcorr > 12.7)::INT) AS p_wet, avg((ws10m > 6.7056)::INT) AS p_windy
FROM nearest
JOIN asked USING (request_id)
LEFT JOIN (SELECT *, strftime(obs_date, '%m-%d') AS calendar_day FROM clean_grid) USING (lat, lon, calendar_day)
GROUP BY ALL
