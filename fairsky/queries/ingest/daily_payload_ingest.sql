-- uses: payload_entries
SELECT location_id, ts::DATE AS obs_date, lat, lon, value AS precipitation_mm, payload_id
FROM payload_entries
WHERE resolution = 'daily' AND code = 'PRECTOTCORR' AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, ts ORDER BY fetched_at DESC, payload_id DESC) = 1
