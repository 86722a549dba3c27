-- uses: valid_forecasts
SELECT parameter, count(*) AS n_forecasts, avg(standard_error) AS avg_standard_error,
       avg(finite_upper - finite_lower) AS avg_interval_width,
       (row_number() OVER (ORDER BY avg(standard_error) DESC, parameter))::INT AS uncertainty_rank
FROM valid_forecasts
WHERE standard_error IS NOT NULL
GROUP BY parameter
