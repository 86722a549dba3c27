-- uses: clean_grid, outline_cells
SELECT area_id, count(DISTINCT (lat, lon)) FILTER (lat IS NOT NULL) AS n_cells,
       avg(prectotcorr) FILTER (obs_date BETWEEN start_date AND end_date) AS avg_precipitation,
       avg(t2m) FILTER (obs_date BETWEEN start_date AND end_date) AS avg_temperature,
       avg(ws10m) FILTER (obs_date BETWEEN start_date AND end_date) AS avg_wind
FROM outline_cells LEFT JOIN clean_grid USING (lat, lon)
GROUP BY area_id
