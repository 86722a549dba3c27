-- uses: clean_grid
WITH saturdays AS (
    SELECT lat, lon, (1 + (obs_date - make_date(year(obs_date), 6, 1)) // 7)::INT AS saturday_no, count(*) AS n_years,
           count(*) FILTER (prectotcorr <= 6.35 AND t2m BETWEEN 15.56 AND 29.44) / count(*) AS good_share
    FROM clean_grid
    WHERE dayname(obs_date) = 'Saturday' AND month(obs_date) IN (6, 7, 8) AND prectotcorr + t2m IS NOT NULL
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY lat, lon ORDER BY good_share DESC, saturday_no))::INT AS saturday_rank,
       saturday_rank = 1 AS is_best, saturday_rank = count(*) OVER (PARTITION BY lat, lon) AS is_worst
FROM saturdays
