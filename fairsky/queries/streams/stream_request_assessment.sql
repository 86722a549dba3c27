-- uses: request_verdicts
SELECT request_id, received_at, status, activity_class, risk_level, suitable, confidence, primary_concerns
FROM request_verdicts
