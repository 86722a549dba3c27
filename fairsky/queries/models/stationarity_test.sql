-- uses: series_residuals
WITH later AS (
    SELECT lat, lon, parameter, k, ts - to_hours(k) AS ts, residual AS later_residual
    FROM series_residuals, generate_series(0, 24) lags (k)
), long_run AS (
    SELECT lat, lon, parameter,
           sum(if(k = 0, 1, 2 * (1 - k / 25)) * residual * later_residual / n_hours) AS long_run_variance
    FROM later JOIN series_residuals USING (lat, lon, parameter, ts) GROUP BY ALL
), running AS (
    SELECT *, sum(residual) OVER (PARTITION BY lat, lon, parameter ORDER BY ts) AS total FROM series_residuals
)
SELECT lat, lon, parameter, n_hours, long_run_variance, sum(total ^ 2) / n_hours ^ 2 / long_run_variance AS kpss,
       (kpss > 0.463)::INT AS d
FROM running JOIN long_run USING (lat, lon, parameter)
GROUP BY lat, lon, parameter, n_hours, long_run_variance
HAVING avg(residual ^ 2) > 1e-9
