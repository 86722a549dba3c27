-- uses: forecasts_in_utc
SELECT *, forecast_timestamp >= '2025-10-07' AND forecast_timestamp < '2025-10-14' AS in_coming_week
FROM forecasts_in_utc
WHERE valid_value IS NOT NULL
