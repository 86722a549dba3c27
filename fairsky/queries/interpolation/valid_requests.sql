-- uses: request_validation
SELECT DISTINCT request_id, latitude, longitude, start_ts, end_ts
FROM activity_requests JOIN request_validation USING (request_id)
WHERE valid
