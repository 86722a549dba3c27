-- uses: payload_entries
SELECT p.payload_id, p.location_id, p.outcome,
       count(DISTINCT hour_key) FILTER (ts IS NOT NULL) AS n_records,
       count(DISTINCT hour_key) FILTER (ts IS NULL) AS n_bad_keys
FROM checked_payloads p
LEFT JOIN payload_entries e ON e.payload_id = p.payload_id AND code = 'PRECTOTCORR'
GROUP BY ALL
