-- uses: clean_grid
SELECT lat, lon, month(obs_date)::INT AS month, day(obs_date)::INT AS day_of_month, variable, count(*) AS n_years,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.9) AS p90_value
FROM clean_grid UNPIVOT (value FOR variable IN (prectotcorr, t2m, ws10m))
GROUP BY ALL
