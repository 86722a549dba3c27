-- uses: forecast_around_requests
SELECT * EXCLUDE (asked) FROM forecast_around_requests WHERE asked
