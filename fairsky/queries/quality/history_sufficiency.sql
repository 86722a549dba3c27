-- uses: weather_in_utc
SELECT location_id, min(ts)::DATE AS first_date, max(ts)::DATE AS last_date,
       coalesce(last_date - first_date + 1, 0) AS span_days, count(DISTINCT ts::DATE) AS days_present,
       span_days >= 730 AS sufficient
FROM locations LEFT JOIN weather_in_utc USING (lat, lon)
GROUP BY location_id
