SELECT make_timestamp(epoch_us(forecast_timestamp)) AS forecast_timestamp, lat, lon, parameter,
       if(isnan(forecast_value), NULL, forecast_value) AS forecast_value,
       if(isnan(prediction_interval_lower), NULL, prediction_interval_lower) AS prediction_interval_lower,
       if(isnan(prediction_interval_upper), NULL, prediction_interval_upper) AS prediction_interval_upper,
       if(isfinite(confidence_level), confidence_level, NULL) AS confidence_level,
       if(isfinite(standard_error), standard_error, NULL) AS standard_error,
       if(isfinite(forecast_value) AND forecast_value > -900, forecast_value, NULL) AS valid_value,
       if(isfinite(prediction_interval_lower), prediction_interval_lower, NULL) AS finite_lower,
       if(isfinite(prediction_interval_upper), prediction_interval_upper, NULL) AS finite_upper
FROM issued_forecasts
