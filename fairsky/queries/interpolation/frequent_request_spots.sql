SELECT floor(latitude)::INT AS lat_degree, floor(longitude)::INT AS lon_degree,
       count(DISTINCT request_id) AS approx_requests
FROM activity_requests
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY 1, 2
QUALIFY approx_requests >= 0.002 * sum(approx_requests) OVER ()
