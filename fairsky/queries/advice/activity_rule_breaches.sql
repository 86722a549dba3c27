-- uses: judged_request_values
SELECT * EXCLUDE (asked) FROM judged_request_values WHERE asked AND severity > 0
