SELECT p.*, l.lat, l.lon, l.name AS location_name,
       CASE WHEN resolution NOT IN ('hourly', 'daily') THEN 'unknown_resolution'
            WHEN l.location_id IS NULL THEN 'unknown_location'
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) != 'OBJECT' THEN 'malformed'
            WHEN json_type(body, '$.properties.parameter.PRECTOTCORR') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
            ELSE 'accepted' END AS outcome
FROM (SELECT DISTINCT * FROM api_payloads) p
LEFT JOIN locations l ON l.location_id = p.location_id
