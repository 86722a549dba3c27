WITH searches AS (
    SELECT DISTINCT search_id, query_text, coalesce(max_results, 5) AS wanted
    FROM place_searches WHERE query_text IS NOT NULL AND wanted BETWEEN 1 AND 20
)
SELECT search_id, count(place_id) AS match_count,
       coalesce((list(place_id ORDER BY place_id) FILTER (place_id IS NOT NULL))[:wanted], []) AS place_ids,
       coalesce((list(name ORDER BY place_id) FILTER (place_id IS NOT NULL))[:wanted], []) AS names
FROM searches LEFT JOIN places ON contains(lower(name), lower(query_text))
GROUP BY search_id, wanted
