-- uses: payload_entries
SELECT payload_id, code, ts, location_id,
       CASE code WHEN 'PRECTOTCORR' THEN 'precipitation_mm'
                 WHEN 'T2M' THEN 'temperature_2m_c'
                 WHEN 'WS10M' THEN 'windspeed_10m_ms'
                 WHEN 'RH2M' THEN 'humidity_2m_pct'
                 WHEN 'ALLSKY_SFC_SW_DWN' THEN 'solar_radiation_wm2'
                 WHEN 'CLOUD_AMT' THEN 'cloud_cover_pct'
                 WHEN 'T2MDEW' THEN 'dewpoint_2m_c'
                 WHEN 'PS' THEN 'surface_pressure_kpa'
                 WHEN 'QV2M' THEN 'specific_humidity_2m'
                 ELSE code || '_value' END AS column_name,
       value
FROM payload_entries
WHERE resolution = 'hourly' AND ts IS NOT NULL
