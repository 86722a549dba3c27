-- uses: clean_grid
SELECT obs_date::TIMESTAMP AS ts, avg(prectotcorr) AS prectotcorr_mm
FROM clean_grid
WHERE obs_date BETWEEN '2022-09-01' AND '2025-09-30' AND lat BETWEEN 6.5 AND 8 AND lon BETWEEN 125 AND 126.5
GROUP BY ALL
