-- uses: clean_grid
SELECT area_id, obs_date, count(*) AS n_cells, count(prectotcorr) AS n_valid, avg(prectotcorr) AS prectotcorr_mm
FROM areas JOIN clean_grid ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
WHERE obs_date BETWEEN start_date AND end_date AND NOT isnan(lat_max) AND NOT isnan(lon_max)
GROUP BY ALL
