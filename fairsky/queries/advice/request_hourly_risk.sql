-- uses: judged_request_hours
SELECT * EXCLUDE (asked, complete) FROM judged_request_hours WHERE asked
