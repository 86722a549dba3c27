-- uses: weather_in_utc, forecasts_in_utc
WITH counts (check_name, observed) AS (
    SELECT 'missing_dates', count(*)
    FROM (SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY)) AS day FROM weather_in_utc)
    WHERE day NOT IN (SELECT ts::DATE FROM weather_in_utc)
    UNION ALL
    SELECT 'negative_precipitation', count(*) FROM weather_data WHERE precipitation_mm < 0
    UNION ALL
    SELECT 'extreme_precipitation', count(*) FROM weather_data
    WHERE if(isnan(precipitation_mm), NULL, precipitation_mm) > 500
    UNION ALL
    SELECT 'wrong_length_series', count(*)
    FROM (SELECT 1 FROM issued_forecasts GROUP BY lat, lon, parameter HAVING count(*) != 336)
    UNION ALL
    SELECT 'null_forecasts', count(*) FROM forecasts_in_utc WHERE forecast_value IS NULL
    UNION ALL
    SELECT 'inverted_intervals', count(*) FROM forecasts_in_utc
    WHERE prediction_interval_lower > prediction_interval_upper
)
SELECT *, if(check_name = 'extreme_precipitation', observed < 10, observed = 0) AS passed FROM counts
