-- uses: request_hourly_forecast
WITH neighbours AS (
    SELECT request_id, km FROM request_distances JOIN valid_forecasts USING (lat, lon)
    WHERE km <= 300 AND forecast_timestamp BETWEEN start_ts AND end_ts
    QUALIFY row_number() OVER (PARTITION BY request_id, forecast_timestamp, parameter
        ORDER BY round(km, 6), lat, lon) <= 3
), distances AS (
    SELECT request_id, min(km) AS near, max(km) AS far FROM neighbours GROUP BY ALL
)
SELECT request_id, near, far, count(*) AS total_records, bool_or(method != 'exact_match') AS interpolation_used,
       CASE WHEN near < 1 THEN 'high' WHEN near < 50 THEN 'medium' WHEN near < 200 THEN 'low' ELSE 'very_low' END
           AS confidence
FROM distances JOIN request_hourly_forecast USING (request_id)
GROUP BY ALL
