-- uses: stream_payload_upsert
SELECT * EXCLUDE (payload_id) FROM stream_payload_upsert
