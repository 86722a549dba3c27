-- uses: clean_grid
WITH shares AS (
    SELECT lat, lon, year(obs_date) AS year, month(obs_date)::INT AS month, hazard, avg(met::INT) AS share
    FROM (SELECT lat, lon, obs_date, t2m > 26.67 AS hot, prectotcorr > 12.7 AS wet, ws10m > 6.7056 AS windy
          FROM clean_grid)
    UNPIVOT (met FOR hazard IN (hot, wet, windy))
    GROUP BY ALL HAVING count(*) >= 20
)
SELECT lat, lon, month, hazard, count(*) AS n_years, avg(share) AS mean_share,
       CASE WHEN count(*) = 1 THEN NULL WHEN abs(10 * regr_slope(share, year)) <= 1e-9 THEN 0
            ELSE 10 * regr_slope(share, year) END AS change_per_decade
FROM shares
GROUP BY ALL
