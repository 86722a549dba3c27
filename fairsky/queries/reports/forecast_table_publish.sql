-- uses: forecasts_in_utc
SELECT forecast_timestamp, lat, lon, parameter, if(isfinite(forecast_value), forecast_value, NULL) AS forecast_value,
       finite_lower AS prediction_interval_lower, finite_upper AS prediction_interval_upper, confidence_level,
       standard_error, forecast_timestamp::DATE AS forecast_date, hour(forecast_timestamp)::INT AS forecast_hour,
       (dayofweek(forecast_timestamp) + 1)::INT AS day_of_week, dayname(forecast_timestamp) AS day_name,
       finite_upper - finite_lower AS interval_width, interval_width / 2 AS uncertainty_margin
FROM forecasts_in_utc
