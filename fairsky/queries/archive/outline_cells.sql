WITH outlines AS (
    SELECT area_id, start_date, end_date, list_filter(boundary, lambda v: isfinite(v.lat) AND isfinite(v.lon)) AS ring
    FROM areas WHERE len(ring) >= 3
), edges AS (
    SELECT area_id, ring[i].lon AS x1, ring[i].lat AS y1, ring[i % len(ring) + 1].lon AS x2,
           ring[i % len(ring) + 1].lat AS y2
    FROM (SELECT *, unnest(generate_series(1, len(ring))) AS i FROM outlines)
), tests AS (
    SELECT *, (x2 - x1) ^ 2 + (y2 - y1) ^ 2 AS squared,
           if(squared = 0, 0, greatest(0, least(1, ((lon - x1) * (x2 - x1) + (lat - y1) * (y2 - y1)) / squared))) AS t
    FROM edges, (SELECT DISTINCT lat, lon FROM grid_daily)
), inside AS (
    SELECT area_id, lat, lon FROM tests GROUP BY ALL
    HAVING min(sqrt((x1 + t * (x2 - x1) - lon) ^ 2 + (y1 + t * (y2 - y1) - lat) ^ 2)) <= 1e-9
        OR count(*) FILTER ((x1 > lon) != (x2 > lon) AND lat < y1 + (y2 - y1) * (lon - x1) / (x2 - x1)) % 2 = 1
)
SELECT area_id, start_date, end_date, lat, lon FROM outlines LEFT JOIN inside USING (area_id)
