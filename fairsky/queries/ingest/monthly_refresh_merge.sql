-- uses: hourly_weather, hourly_payload_ingest
WITH stored AS (SELECT hour_start AS ts, * EXCLUDE (hour_start, n_rows) FROM hourly_weather)
SELECT * FROM (
    SELECT *, 'kept' AS origin FROM stored ANTI JOIN hourly_payload_ingest USING (ts, lat, lon)
    UNION ALL
    SELECT *, 'replaced' FROM hourly_payload_ingest SEMI JOIN stored USING (ts, lat, lon)
    UNION ALL
    SELECT *, 'added' FROM hourly_payload_ingest ANTI JOIN stored USING (ts, lat, lon)
)
WHERE ts::DATE BETWEEN '2022-10-01' AND '2025-10-31'
