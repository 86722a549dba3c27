-- uses: clean_grid
WITH samples AS (
    SELECT *, DATE '2020-01-01'
        + ((dayofyear(make_date(2020, month(obs_date), day(obs_date))) - 1 + shift + 366) % 366)::INT AS centre
    FROM clean_grid, generate_series(-7, 7) shifts (shift)
)
SELECT lat, lon, month(centre)::INT AS month, day(centre)::INT AS day_of_month, count(*) AS n_days,
       avg((t2m > 26.67)::INT) AS p_hot, avg((prectotcorr > 12.7)::INT) AS p_wet, avg((ws10m > 6.7056)::INT) AS p_windy
FROM samples
GROUP BY ALL
