-- uses: valid_forecasts
SELECT (row_number() OVER (ORDER BY forecast_value DESC, forecast_timestamp, lat, lon))::INT AS alert_rank,
       forecast_timestamp, lat, lon, round(forecast_value + 1e-9, 2) AS precip_mm_per_hour,
       dayname(forecast_timestamp) AS day_name
FROM valid_forecasts
WHERE parameter = 'precipitation' AND forecast_value > 5
QUALIFY alert_rank <= 20
