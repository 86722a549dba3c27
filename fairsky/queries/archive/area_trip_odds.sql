-- uses: clean_grid, outline_cells
WITH trip_days AS (
    SELECT DISTINCT area_id, month(trip_date)::INT AS month, day(trip_date)::INT AS day_of_month
    FROM (SELECT area_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS trip_date FROM areas)
)
SELECT area_id, month, day_of_month, count(*) AS n_rows, count(DISTINCT year(obs_date)) AS n_years,
       avg((t2m > 35)::INT) AS p_hot, avg((t2m < 4.44)::INT) AS p_cold, avg((prectotcorr > 25.4)::INT) AS p_wet,
       avg(t2m) AS avg_temperature, avg(prectotcorr) AS avg_precipitation
FROM outline_cells JOIN trip_days USING (area_id) JOIN clean_grid USING (lat, lon)
WHERE month(obs_date) = month AND day(obs_date) = day_of_month
GROUP BY ALL
