-- uses: payload_entries
SELECT ts, lat, lon, location_name,
       max(value) FILTER (code = 'PRECTOTCORR') AS precipitation_mm,
       max(value) FILTER (code = 'T2M') AS temperature_2m_c,
       max(value) FILTER (code = 'WS10M') AS windspeed_10m_ms,
       max(value) FILTER (code = 'RH2M') AS humidity_2m_pct,
       max(value) FILTER (code = 'ALLSKY_SFC_SW_DWN') AS solar_radiation_wm2,
       max(value) FILTER (code = 'CLOUD_AMT') AS cloud_cover_pct,
       payload_id
FROM payload_entries
WHERE resolution = 'hourly' AND ts IS NOT NULL
GROUP BY ts, lat, lon, location_name, payload_id, fetched_at
HAVING bool_or(code = 'PRECTOTCORR')
QUALIFY row_number() OVER (PARTITION BY ts, lat, lon ORDER BY fetched_at DESC, payload_id DESC) = 1
