-- uses: training_series_hourly
WITH hours AS (
    SELECT lat, lon, parameter, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM training_series_hourly GROUP BY lat, lon, parameter
)
SELECT h.lat, h.lon, h.parameter, h.ts,
       if(a.ts = b.ts, a.value, a.value + (b.value - a.value) * epoch(h.ts - a.ts) / epoch(b.ts - a.ts)) AS value,
       a.ts != b.ts AS filled
FROM hours h
ASOF JOIN training_series_hourly a ON a.lat = h.lat AND a.lon = h.lon AND a.parameter = h.parameter AND h.ts >= a.ts
ASOF JOIN training_series_hourly b ON b.lat = h.lat AND b.lon = h.lon AND b.parameter = h.parameter AND h.ts <= b.ts
