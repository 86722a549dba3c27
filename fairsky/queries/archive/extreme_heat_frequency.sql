-- uses: clean_grid
WITH days AS (
    SELECT *, year(obs_date)::INT AS year, month(obs_date) AS month FROM clean_grid WHERE t2m IS NOT NULL
), thresholds AS (
    SELECT lat, lon, month, list_sort(list(t2m))[(9 * count(*) + 9) // 10] AS threshold
    FROM days GROUP BY lat, lon, month
), flagged AS (
    SELECT lat, lon, year, t2m > threshold AS extreme,
           obs_date - (row_number() OVER (PARTITION BY lat, lon, year, t2m > threshold ORDER BY obs_date))::INT AS run
    FROM days JOIN thresholds USING (lat, lon, month)
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY lat, lon, year, extreme, run) AS run_length FROM flagged
)
SELECT lat, lon, year, count(*) AS n_days, count(*) FILTER (extreme) AS extreme_days,
       avg(extreme::INT) AS extreme_share, coalesce(max(run_length) FILTER (extreme), 0) AS longest_run
FROM runs
GROUP BY ALL
